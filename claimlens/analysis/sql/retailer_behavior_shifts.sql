WITH rates AS (
    SELECT retailer_id, fiscal_month, ifnull(claims, 0) / loads AS rate
    FROM (SELECT retailer_id, fiscal_month, count(*) AS loads FROM $staged_shipments GROUP BY ALL)
    LEFT JOIN (
        SELECT retailer_id, fiscal_month, count(*) AS claims FROM $staged_claims GROUP BY ALL
    ) USING (retailer_id, fiscal_month)
    WHERE retailer_id IS NOT NULL AND fiscal_month IS NOT NULL
),
cuts AS (
    SELECT
        retailer_id,
        cut.fiscal_month AS shift_month,
        list(other.rate) FILTER (other.fiscal_month < cut.fiscal_month) AS early,
        list(other.rate) FILTER (other.fiscal_month >= cut.fiscal_month) AS late,
        len(early) * list_var_pop(early) + len(late) * list_var_pop(late) AS squares
    FROM rates AS cut JOIN rates AS other USING (retailer_id)
    GROUP BY retailer_id, cut.fiscal_month
    HAVING len(early) >= 3 AND len(late) >= 3
)
SELECT DISTINCT ON (retailer_id)
    retailer_id,
    (len(early) + len(late))::INTEGER AS months,
    shift_month,
    list_avg(early) AS rate_before,
    list_avg(late) AS rate_after
FROM cuts
QUALIFY squares <= min(squares) OVER (PARTITION BY retailer_id) + 1e-9
ORDER BY retailer_id, shift_month
