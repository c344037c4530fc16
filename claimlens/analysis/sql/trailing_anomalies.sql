WITH months AS (
    SELECT
        retailer_id, reason_code, fiscal_month,
        count(*) AS claims,
        sum(deduction_amount)::DOUBLE AS gross_amount
    FROM $staged_claims
    WHERE retailer_id IS NOT NULL AND reason_code IS NOT NULL AND fiscal_month IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        count(*) OVER past::INTEGER AS history_months,
        if(
            count(DISTINCT claims) OVER past > 1,
            (claims - avg(claims) OVER past) / stddev_samp(claims) OVER past,
            0
        )::DECIMAL(38, 10) AS n,
        if(
            count(DISTINCT gross_amount) OVER past > 1,
            (gross_amount - avg(gross_amount) OVER past) / stddev_samp(gross_amount) OVER past,
            0
        )::DECIMAL(38, 10) AS money
    FROM months
    WINDOW past AS (
        PARTITION BY retailer_id, reason_code ORDER BY fiscal_month
        ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    * EXCLUDE (n, money),
    if(history_months >= 6, round(n, 2), NULL)::DOUBLE AS count_zscore,
    if(history_months >= 6, round(money, 2), NULL)::DOUBLE AS amount_zscore,
    CASE
        WHEN greatest(count_zscore, amount_zscore) >= 2 THEN 'spike'
        WHEN least(count_zscore, amount_zscore) <= -2 THEN 'drop'
        ELSE 'normal'
    END AS anomaly_direction
FROM compared
