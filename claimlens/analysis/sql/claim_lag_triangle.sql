WITH cells AS (
    SELECT
        ship_month_start,
        date_diff('month', ship_month_start, month_start)::INTEGER AS lag_months,
        count(*) AS claims,
        sum(deduction_amount) AS gross
    FROM $staged_claims JOIN $staged_shipments USING (shipment_id)
    WHERE lag_months IS NOT NULL
    GROUP BY ALL
)
SELECT
    ship_month_start AS ship_month, lag_months, claims,
    gross::DOUBLE AS gross_amount,
    sum(gross) OVER (PARTITION BY ship_month ORDER BY lag_months)::DOUBLE AS cumulative_amount,
    100 * cumulative_amount / nullif(revenue, 0) AS cumulative_rate_pct
FROM cells
JOIN (SELECT ship_month_start, sum(invoice_amount) AS revenue FROM $staged_shipments GROUP BY ALL)
    USING (ship_month_start)
