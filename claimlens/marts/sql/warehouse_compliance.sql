SELECT
    warehouse_id,
    fiscal_quarter,
    count(*) AS total_shipments,
    count(nullif(on_time, true)) AS late_shipments,
    count(nullif(delivered_in_full, true)) AS short_shipments,
    count(nullif(asn_submitted, true)) AS missing_asn,
    count(nullif(label_compliant, true)) AS label_violations,
    count(fill_rate) AS known_fill_rates,
    sum(fill_rate::DECIMAL(18, 6))::DOUBLE AS fill_rate_sum,
    count(dock_delay_hours) AS known_dock_delays,
    sum(dock_delay_hours::DECIMAL(18, 6))::DOUBLE AS dock_delay_sum,
    warehouse_name, region, capacity_tier
FROM fact_shipments LEFT JOIN dim_warehouses USING (warehouse_id)
GROUP BY ALL
