SELECT
    fiscal_quarter,
    count(*) AS total_shipments,
    sum(invoice_amount::DECIMAL(18, 6))::DOUBLE AS invoiced_sum
FROM fact_shipments
GROUP BY ALL
