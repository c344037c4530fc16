WITH claims AS $staged_claims,
judged AS (
    SELECT *, (
        SELECT count(is_valid) >= 20 AND 4 * count(*) FILTER (NOT is_valid) >= 3 * count(is_valid)
        FROM claims AS past
        WHERE past.retailer_id = c.retailer_id
            AND past.reason_code = c.reason_code
            AND past.deduction_date < c.deduction_date
    ) AS picked
    FROM claims AS c
)
SELECT
    retailer_id,
    reason_code,
    count(*) AS claims,
    count(*) FILTER (picked) AS picked_claims,
    sum(if(picked, deduction_amount, 0))::DOUBLE AS picked_amount,
    sum(if(picked AND NOT is_valid, deduction_amount, 0))::DOUBLE AS caught_amount,
    sum(if(picked AND NOT is_valid AND NOT is_disputed, deduction_amount, 0))::DOUBLE
        AS newly_disputed_amount,
    sum(if(picked AND is_valid, deduction_amount, 0))::DOUBLE AS wrong_amount,
    sum(if(picked IS NOT TRUE AND NOT is_valid, deduction_amount, 0))::DOUBLE AS missed_amount,
    min(deduction_date) FILTER (picked) AS first_picked
FROM judged
GROUP BY ALL
