WITH records (table_name, record_id, record) AS (
    SELECT 'fact_deductions', deduction_id, to_json(t) FROM fact_deductions AS t
    UNION ALL SELECT 'fact_shipments', shipment_id, to_json(t) FROM fact_shipments AS t
    UNION ALL SELECT 'fact_promotions', promo_id, to_json(t) FROM fact_promotions AS t
),
repeats AS (
    SELECT table_name, record_id, count(*) AS row_count, list(DISTINCT record) AS versions
    FROM records
    WHERE record_id IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
)
SELECT
    table_name, record_id, row_count,
    len(versions) AS version_count,
    list_aggregate(
        [
            field FOR field IN json_keys(versions[1])
            IF list_unique([json_extract(v, field)::VARCHAR FOR v IN versions]) > 1
        ],
        'string_agg',
        ','
    ) AS differing_columns
FROM repeats
