WITH versions AS (
    SELECT
        deduction_id, revision_id, revised_at, retailer_id, deduction_date,
        round(ifnull(deduction_amount, 0)::VARCHAR::DECIMAL(38, 17), 2) AS amount,
        round(ifnull(recovered_amount, 0)::VARCHAR::DECIMAL(38, 17), 2) AS recovered,
        dense_rank() OVER (
            PARTITION BY deduction_id ORDER BY revised_at NULLS FIRST, revision_id NULLS FIRST
        ) AS place
    FROM (
        FROM fact_deductions
        UNION ALL BY NAME
        SELECT DISTINCT * FROM deduction_revisions WHERE deduction_id NOTNULL
    )
),
bookings (retailer_id, day, fresh, adjusted, recovered) AS (
    SELECT retailer_id, deduction_date, amount, 0, recovered FROM versions WHERE revision_id ISNULL
    UNION ALL
    SELECT retailer_id, revised_at, 0, amount, recovered FROM versions WHERE revision_id NOTNULL
    UNION ALL
    SELECT old.retailer_id, later.revised_at, 0, -old.amount, -old.recovered
    FROM versions AS old
    JOIN versions AS later ON later.deduction_id = old.deduction_id AND later.place = old.place + 1
),
months AS (
    SELECT
        retailer_id,
        date_trunc('month', day)::DATE AS month_start,
        sum(fresh)::DOUBLE AS new_amount,
        sum(adjusted)::DOUBLE AS adjustment_amount,
        sum(recovered)::DOUBLE AS recovered_amount,
        sum(fresh + adjusted - recovered) AS change
    FROM bookings
    GROUP BY ALL
)
SELECT
    * EXCLUDE (change),
    (sum(change) OVER so_far - change)::DOUBLE AS opening_balance,
    (sum(change) OVER so_far)::DOUBLE AS closing_balance
FROM months
WINDOW so_far AS (PARTITION BY retailer_id ORDER BY month_start NULLS FIRST)
