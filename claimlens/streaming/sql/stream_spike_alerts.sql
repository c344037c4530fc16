WITH weekly AS (
    SELECT
        retailer_id, reason_code, date_trunc('week', deduction_date)::DATE AS week_start,
        count(*) AS n
    FROM $staged_claims
    WHERE retailer_id IS NOT NULL AND reason_code IS NOT NULL AND deduction_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        retailer_id, reason_code,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM weekly
    GROUP BY retailer_id, reason_code
)
SELECT
    *,
    avg(claims) OVER past AS baseline_mean,
    round(
        ((claims - baseline_mean) / nullif(stddev_samp(claims) OVER past, 0))::DECIMAL(38, 10), 2
    )::DOUBLE AS count_zscore
FROM (SELECT calendar.*, ifnull(n, 0) AS claims FROM calendar NATURAL LEFT JOIN weekly)
WINDOW past AS (
    PARTITION BY retailer_id, reason_code ORDER BY week_start
    ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER past = 12 AND count_zscore >= 2
