"""Retailer behavior metrics. Window functions run on one row per retailer and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import to_cents, count_where, money_sum, percent
from claimlens.functions.periods import quarter_number
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.ordering import running_totals
from claimlens.operators.sizing import prepare_for_reuse

# Tolerance for floating-point comparisons.
EPSILON = 1e-9

RETAILER_MONTH_KEYS = ["retailer_id", "fiscal_month"]


def retailer_invalid_trend(claims: DataFrame) -> DataFrame:
    """Rank retailers by invalid claim rate, with its slope in percentage points per quarter."""
    quarterly_counts = (
        claims.groupBy("retailer_id", "fiscal_quarter")
        .agg(F.count("*").alias("total"), count_where("NOT is_valid").alias("invalid"))
        .withColumn("quarter_no", quarter_number("fiscal_quarter"))
        .dropna()
    )
    retailer_metrics = quarterly_counts.groupBy("retailer_id").agg(
        F.sum("total").alias("claims"),
        F.count("*").alias("quarters"),
        percent("sum(invalid)", "sum(total)").alias("invalid_rate_pct"),
        F.regr_slope(percent("invalid", "total"), "quarter_no").alias("slope"),
    )
    return retailer_metrics.select(
        "retailer_id",
        "claims",
        "quarters",
        "invalid_rate_pct",
        F.rank().over(Window.orderBy(F.desc("invalid_rate_pct"))).alias("rate_rank"),
        F.expr(f"if(abs(slope) <= {EPSILON}, 0, slope) AS slope_pts"),
    ).withColumn("trend_direction", rules.trend_direction("slope_pts"))


def deduction_concentration(claims: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the Pareto curve of deductions by retailer, and deductions as a share of revenue."""
    deduction_totals = prepare_for_reuse(
        claims.dropna(subset="retailer_id")
        .groupBy("retailer_id")
        .agg(money_sum("deduction_amount").alias("gross_amount"))
    )
    invoice_totals = shipments.groupBy("retailer_id").agg(
        money_sum("invoice_amount").alias("invoiced")
    )
    pareto_curve = running_totals(
        deduction_totals.withColumn(
            "total", deduction_totals.agg(money_sum("gross_amount")).scalar()
        ),
        keys=[],
        order=[F.desc("gross_amount"), F.asc("retailer_id")],
        amounts={"place": F.lit(1), "cents_so_far": to_cents("gross_amount")},
    )
    return pareto_curve.join(invoice_totals, "retailer_id", "left").select(
        F.expr("int(place) AS place"),
        "retailer_id",
        "gross_amount",
        percent("gross_amount", "total").alias("share_pct"),
        F.expr("100 * try_divide(cents_so_far / 100, total) AS cumulative_share_pct"),
        F.zeroifnull("invoiced").alias("invoiced"),
        percent("gross_amount", "invoiced").alias("deduction_rate_pct"),
    )


def retailer_otif_compliance(shipments: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compare monthly on-time-in-full rates with retailer thresholds and count consecutive misses.

    A shipment with a null flag is not OTIF. A month without shipments does not reset the streak.
    """
    monthly_otif = (
        shipments.dropna(subset=RETAILER_MONTH_KEYS)
        .groupBy(*RETAILER_MONTH_KEYS)
        .agg(
            F.count("*").alias("shipments"),
            count_where("on_time AND delivered_in_full").alias("otif_shipments"),
        )
        .withColumn("otif_rate", F.expr("otif_shipments / shipments"))
    )
    cumulative_window = Window.partitionBy("retailer_id").orderBy("fiscal_month")
    last_compliant_month = F.max(F.expr("if(below_threshold, 0, month_no)")).over(
        cumulative_window
    )
    return (
        lookup_dimension(monthly_otif, retailers, "retailer_id", "otif_threshold")
        .withColumn("below_threshold", F.expr("otif_rate < otif_threshold"))
        .withColumn("month_no", F.row_number().over(cumulative_window))
        .withColumn("months_in_a_row", F.col("month_no") - last_compliant_month)
        .drop("month_no")
    )


def retailer_behavior_shifts(
    claims: DataFrame, shipments: DataFrame, min_months: int = 3
) -> DataFrame:
    """Detect the strongest change point in each retailer's monthly claims per shipment.

    Splits the series into two segments of at least ``min_months`` each, minimizing the squared
    error around the segment means. Ties are broken by choosing the earliest split.
    """
    retailer_window = Window.partitionBy("retailer_id")
    before_window = retailer_window.orderBy("fiscal_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = retailer_window.orderBy("fiscal_month").rowsBetween(
        0, Window.unboundedFollowing
    )

    shipment_counts = (
        shipments.groupBy(*RETAILER_MONTH_KEYS)
        .agg(F.count("*").alias("shipments"))
        .dropna()
    )
    claim_counts = claims.groupBy(*RETAILER_MONTH_KEYS).agg(
        F.count("*").alias("claims")
    )
    candidate_splits = (
        shipment_counts.join(claim_counts, RETAILER_MONTH_KEYS, "left")
        .withColumn("rate", F.expr("zeroifnull(claims) / shipments"))
        .select(
            *RETAILER_MONTH_KEYS,
            F.count("*").over(before_window).alias("before"),
            F.count("*").over(after_window).alias("after"),
            F.avg("rate").over(before_window).alias("rate_before"),
            F.avg("rate").over(after_window).alias("rate_after"),
        )
        .filter(F.least("before", "after") >= min_months)
    )
    # Maximizing the between-segment sum of squares minimizes the within-segment squared error.
    between_ss = F.expr(
        "before * after / (before + after) * pow(rate_after - rate_before, 2)"
    )
    return (
        candidate_splits.withColumn(
            "shortfall", F.max(between_ss).over(retailer_window) - between_ss
        )
        .filter(F.col("shortfall") <= EPSILON)
        .groupBy("retailer_id")
        .agg(
            F.expr("int(max(before + after)) AS months"),
            F.min("fiscal_month").alias("shift_month"),
            F.min_by("rate_before", "before").alias("rate_before"),
            F.min_by("rate_after", "before").alias("rate_after"),
        )
    )
