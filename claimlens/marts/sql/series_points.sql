-- Each retailer, reason and quarter with the mean and deviation of its whole series.
SELECT
    *,
    avg(claims) OVER series AS count_mean,
    stddev_samp(claims) OVER series AS count_sd,
    avg(gross_sum) OVER series AS amount_mean,
    stddev_samp(gross_sum) OVER series AS amount_sd
FROM $claim_figures
WHERE grain = 'retailer and reason'
WINDOW series AS (PARTITION BY retailer_name, reason_code)
