WITH months AS (
    SELECT
        retailer_id,
        fiscal_month,
        count(*) AS shipments,
        count(*) FILTER (on_time AND delivered_in_full) AS otif_shipments,
        otif_shipments / shipments AS otif_rate,
        otif_threshold,
        otif_shipments < otif_threshold::DECIMAL(12, 8) * shipments AS below_threshold
    FROM $staged_shipments LEFT JOIN dim_retailers USING (retailer_id)
    WHERE retailer_id IS NOT NULL AND fiscal_month IS NOT NULL
    GROUP BY retailer_id, fiscal_month, otif_threshold
),
runs AS (
    SELECT *, count(*) FILTER (below_threshold IS NOT TRUE) OVER so_far AS run
    FROM months
    WINDOW so_far AS (PARTITION BY retailer_id ORDER BY fiscal_month)
)
SELECT * EXCLUDE (run), count(*) FILTER (below_threshold) OVER so_far::INTEGER AS months_in_a_row
FROM runs
WINDOW so_far AS (PARTITION BY retailer_id, run ORDER BY fiscal_month)
