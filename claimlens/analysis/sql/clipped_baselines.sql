WITH RECURSIVE passes AS (
    SELECT retailer_id, reason_code, count(*)::INTEGER AS quarters, 0 AS done, list(amount) AS kept
    FROM (
        SELECT retailer_id, reason_code, fiscal_quarter, sum(deduction_amount)::DOUBLE AS amount
        FROM $staged_claims
        WHERE retailer_id IS NOT NULL AND reason_code IS NOT NULL AND fiscal_quarter IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY retailer_id, reason_code
    UNION ALL
    SELECT
        retailer_id, reason_code, quarters, done + 1,
        [x FOR x IN kept IF round((abs(x - mean) / spread)::DECIMAL(38, 10), 2) < 2] AS remaining
    FROM (
        SELECT *, list_avg(kept) AS mean, nullif(list_stddev_samp(kept), 0) AS spread FROM passes
    )
    WHERE list_unique(kept) > 1 AND len(remaining) < len(kept)
)
SELECT
    retailer_id, reason_code, quarters,
    len(kept)::INTEGER AS kept_quarters,
    done AS rounds,
    list_avg(kept) AS baseline_amount,
    list_stddev_samp(kept) AS baseline_sd
FROM passes
QUALIFY done = max(done) OVER (PARTITION BY retailer_id, reason_code)
