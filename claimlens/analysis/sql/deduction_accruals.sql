WITH today AS $latest_business_day,
months AS (
    SELECT
        ship_month_start AS ship_month,
        date_diff('month', ship_month_start, (FROM today))::INTEGER AS age_months,
        ifnull(sum(invoice_amount), 0)::DOUBLE AS invoiced
    FROM $staged_shipments
    WHERE ship_month_start IS NOT NULL
    GROUP BY ship_month_start
),
triangle AS (
    SELECT
        s.ship_month_start AS ship_month,
        date_diff('month', s.ship_month_start, c.deduction_date) AS lag_months,
        sum(c.deduction_amount)::DOUBLE AS gross_amount
    FROM $staged_claims AS c JOIN $staged_shipments AS s USING (shipment_id)
    WHERE s.ship_month_start IS NOT NULL AND c.deduction_date <= (FROM today)
    GROUP BY ALL
),
rates AS (
    SELECT
        lag_months,
        sum(gross_amount)
            / (SELECT nullif(sum(invoiced), 0) FROM months WHERE age_months >= lag_months) AS rate
    FROM triangle
    GROUP BY lag_months
)
SELECT
    *,
    (SELECT ifnull(sum(gross_amount), 0) FROM triangle WHERE ship_month = months.ship_month)
        AS taken_amount,
    invoiced * (SELECT ifnull(sum(rate), 0) FROM rates WHERE lag_months > age_months)
        AS accrual_amount,
    (FROM today) AS as_of
FROM months
