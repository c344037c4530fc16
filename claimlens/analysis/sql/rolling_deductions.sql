WITH days AS (
    SELECT
        retailer_id,
        unnest(generate_series(min(deduction_date), max(deduction_date), INTERVAL 1 DAY))::DATE
            AS day
    FROM $staged_claims
    WHERE retailer_id IS NOT NULL
    GROUP BY retailer_id
)
SELECT
    days.retailer_id,
    day,
    count(*) FILTER (deduction_date = day) AS claims,
    sum(if(deduction_date = day, deduction_amount, 0))::DOUBLE AS gross_amount,
    count(deduction_id) AS claims_28d,
    ifnull(sum(deduction_amount), 0)::DOUBLE AS gross_28d,
    100 * count(*) FILTER (is_invalid) / nullif(claims_28d, 0) AS invalid_rate_28d_pct
FROM days
LEFT JOIN $staged_claims AS c
    ON c.retailer_id = days.retailer_id AND deduction_date BETWEEN day - 27 AND day
GROUP BY days.retailer_id, day
