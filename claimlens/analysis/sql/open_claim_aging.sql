WITH aged AS (
    SELECT *, as_of - deduction_date AS age
    FROM $dispute_queue LEFT JOIN dim_dispute_terms USING (retailer_id), $latest_business_day
)
SELECT
    retailer_id,
    CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age > 365 THEN 'older'
        ELSE format('up to {} days', list_min([n FOR n IN [30, 60, 90, 180, 365] IF n >= age]))
    END AS age_band,
    count(*) AS open_claims,
    sum(deduction_amount::DECIMAL(18, 2))::DOUBLE AS open_amount,
    sum(if(high_value, deduction_amount, 0)::DECIMAL(18, 2))::DOUBLE AS high_value_amount,
    sum(if(dispute_window_days - age BETWEEN 0 AND 13, deduction_amount, 0)::DECIMAL(18, 2))::DOUBLE
        AS urgent_amount,
    sum(if(age > dispute_window_days, deduction_amount, 0)::DECIMAL(18, 2))::DOUBLE AS lapsed_amount,
    max(age)::INTEGER AS oldest_days,
    as_of
FROM aged
WHERE ifnull(age, 0) >= 0
GROUP BY ALL
