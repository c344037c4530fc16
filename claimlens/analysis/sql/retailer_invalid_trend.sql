WITH quarters AS (
    SELECT
        retailer_id,
        4 * fiscal_quarter[3:6]::INTEGER + fiscal_quarter[8]::INTEGER AS x,
        count(*) AS total,
        count(*) FILTER (is_invalid) AS invalid
    FROM $staged_claims
    WHERE retailer_id IS NOT NULL AND regexp_full_match(fiscal_quarter, 'FY[0-9]{4}Q[1-4]')
    GROUP BY retailer_id, fiscal_quarter
),
retailers AS (
    SELECT
        retailer_id,
        sum(total)::BIGINT AS claims,
        count(*) AS quarters,
        100 * sum(invalid) / sum(total) AS invalid_rate_pct,
        if(count(*) > 1, regr_slope(100 * invalid / total, x), NULL) AS slope
    FROM quarters
    GROUP BY ALL
)
SELECT
    * EXCLUDE (slope),
    rank() OVER (ORDER BY invalid_rate_pct DESC)::INTEGER AS rate_rank,
    if(abs(slope) <= 1e-9, 0, slope) AS slope_pts,
    if(slope_pts > 0, 'worse', 'better') AS trend_direction
FROM retailers
