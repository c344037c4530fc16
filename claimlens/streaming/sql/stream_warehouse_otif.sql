SELECT
    warehouse_id,
    date_trunc('week', arrival_dt)::DATE AS week_start,
    count(*) AS shipments,
    count(nullif(on_time, true)) AS late_shipments,
    count(nullif(delivered_in_full, true)) AS short_shipments,
    count(*) FILTER (on_time AND delivered_in_full) AS otif_shipments,
    100 * otif_shipments / shipments AS otif_pct,
    avg(dock_delay_hours) AS avg_dock_delay_hrs
FROM $staged_shipments
WHERE arrival_dt IS NOT NULL
GROUP BY warehouse_id, week_start
