WITH scored AS (
    SELECT
        *,
        round(if(count_sd > 1e-9, (claims - count_mean) / count_sd, 0)::DECIMAL(38, 10), 2) AS n,
        round(if(amount_sd > 1e-9, (gross_sum - amount_mean) / amount_sd, 0)::DECIMAL(38, 10), 2)
            AS money
    FROM $series_points
)
SELECT
    retailer_name, reason_code, reason_description, fiscal_quarter,
    claims AS deduction_count,
    whole_gross AS total_deduction_amount,
    invalid_claims AS invalid_count,
    whole_invalid AS invalid_amount,
    invalid_rate::DOUBLE AS invalid_rate_pct,
    round(count_mean::DECIMAL(38, 10), 2)::DOUBLE AS avg_count_hist,
    round(amount_mean::DECIMAL(38, 8))::DOUBLE AS avg_amount_hist,
    n::DOUBLE AS count_zscore,
    ifnull(money, 0)::DOUBLE AS amount_zscore,
    greatest(abs(n), abs(money)) >= 2 AS is_anomaly,
    if(is_anomaly, if(greatest(n, money) >= 2, 'spike', 'drop'), 'normal') AS anomaly_direction
FROM scored
