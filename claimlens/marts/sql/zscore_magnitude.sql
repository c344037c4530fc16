SELECT
    * EXCLUDE (count_zscore, amount_zscore),
    abs(count_zscore) AS count_zscore_magnitude,
    abs(amount_zscore) AS amount_zscore_magnitude
FROM $series_zscores
