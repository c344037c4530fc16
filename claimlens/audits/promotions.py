"""Audits that reconcile promotional claims with promotions.

A retailer and product can have many promotions and many shipments. To limit join fan-out,
shipments are reduced to days and promotions to date ranges before they are joined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.exact import money_sum, round_half_up, rounded_share
from claimlens.operators.joins import attach, join_facts
from claimlens.operators.sizing import prepare_for_reuse
from claimlens.operators.spans import range_join_days

LISTING_KEYS = ["retailer_id", "sku_id"]
PROMO_PERIOD_KEYS = [*LISTING_KEYS, "first_day", "last_day"]
IS_PROMOTIONAL = rules.has_reason(rules.PROMOTION_REASONS)


def link_promotions(claims: DataFrame, promotions: DataFrame) -> DataFrame:
    """Link promotional claims to their retailer and product's lowest promo id, ignoring dates."""
    base_claims = claims.select("deduction_id", *LISTING_KEYS, "reason_code")
    promo_lookup = promotions.groupBy(*LISTING_KEYS).agg(
        F.min("promo_id").alias("linked_promo_id"),
        F.count_distinct("promo_id").alias("candidates"),
    )
    # Non-promotional claims bypass the join.
    non_promo_claims = base_claims.filter(f"({IS_PROMOTIONAL}) IS NOT TRUE")
    return (
        attach(
            base_claims.filter(IS_PROMOTIONAL),
            prepare_for_reuse(promo_lookup),
            LISTING_KEYS,
        )
        .unionByName(non_promo_claims, allowMissingColumns=True)
        .select(
            *base_claims.columns,
            "linked_promo_id",
            F.zeroifnull("candidates").alias("candidates"),
        )
    )


def promo_claim_audit(
    claims: DataFrame, shipments: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute each promotional claim's excess over the highest allowance on its delivery date."""
    promo_claims = claims.filter(IS_PROMOTIONAL).select(
        "deduction_id", "shipment_id", "deduction_amount"
    )
    claim_deliveries = prepare_for_reuse(
        join_facts(
            promo_claims, _select_deliveries(shipments), ["shipment_id"], "inner"
        )
    )
    active_promos = _active_promotions_by_day(
        claim_deliveries.select(*LISTING_KEYS, "day").distinct(), promotions
    )
    excess_expr = (
        "if(allowed_amount > deduction_amount, 0, deduction_amount - allowed_amount)"
    )
    return (
        attach(
            claim_deliveries, prepare_for_reuse(active_promos), [*LISTING_KEYS, "day"]
        )
        .fillna(0, ["covering_promos", "allowance_pct"])
        .select(
            *promo_claims.columns,
            "covering_promos",
            "best_promo_id",
            "allowance_pct",
            rounded_share("invoice_amount", "allowance_pct").alias("allowed_amount"),
        )
        .withColumn("excess_amount", round_half_up(excess_expr, 2))
    )


def promotion_allowances(
    promotions: DataFrame, shipments: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute each promotion's allowance earned on shipments and the amount claimed against it."""
    promos = _select_promotions(promotions)
    daily_shipments = (
        _select_deliveries(shipments)
        .groupBy(*LISTING_KEYS, "day")
        .agg(
            F.count("*").alias("shipments"),
            money_sum("invoice_amount").alias("invoiced"),
        )
    )
    shipment_totals = (
        range_join_days(
            daily_shipments, promos.select(*PROMO_PERIOD_KEYS).distinct(), LISTING_KEYS
        )
        .groupBy(*PROMO_PERIOD_KEYS)
        .agg(
            F.sum("shipments").alias("shipments"),
            money_sum("invoiced").alias("invoiced"),
        )
    )
    claim_totals = claims.groupBy("promo_id").agg(
        F.count("*").alias("claims"),
        money_sum("deduction_amount").alias("claimed_amount"),
    )
    return (
        attach(
            prepare_for_reuse(attach(promos, shipment_totals, PROMO_PERIOD_KEYS)),
            claim_totals,
            ["promo_id"],
        )
        .fillna(0, ["shipments", "invoiced", "claims", "claimed_amount"])
        .selectExpr(
            "promo_id",
            "agreed_allowance_pct",
            "shipments",
            "invoiced",
            "invoiced * agreed_allowance_pct AS earned_allowance",
            "claims",
            "claimed_amount",
        )
    )


def _select_deliveries(shipments: DataFrame) -> DataFrame:
    return shipments.selectExpr(
        "shipment_id", *LISTING_KEYS, "date(appointment_dt) AS day", "invoice_amount"
    )


def _select_promotions(promotions: DataFrame) -> DataFrame:
    return promotions.filter("isnotnull(promo_id)").selectExpr(
        "promo_id",
        *LISTING_KEYS,
        "promo_start_date AS first_day",
        "promo_end_date AS last_day",
        "agreed_allowance_pct",
    )


def _active_promotions_by_day(
    listing_days: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Count active promo ids per listing and day, and select the one with the highest allowance."""
    # Date ranges for the same id may overlap. Each row counts only on days not covered by a
    # preceding row for that id, which turns the distinct count into a plain sum.
    preceding_window = (
        Window.partitionBy(*LISTING_KEYS, "promo_id")
        .orderBy("first_day", "last_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    promo_periods = (
        _select_promotions(promotions)
        .dropna()
        .filter("first_day <= last_day")
        .groupBy(*PROMO_PERIOD_KEYS, "promo_id")
        .agg(F.max("agreed_allowance_pct").alias("allowance_pct"))
        .withColumn("counted_until", F.max("last_day").over(preceding_window))
        .groupBy(*PROMO_PERIOD_KEYS, "counted_until")
        .agg(
            F.count("*").alias("ids"),
            F.expr("min(struct(-allowance_pct, promo_id, allowance_pct)) AS best"),
        )
    )
    return (
        range_join_days(listing_days, promo_periods, LISTING_KEYS)
        .groupBy(*LISTING_KEYS, "day")
        .agg(
            F.expr("sum(if(day <= counted_until, 0, ids)) AS covering_promos"),
            F.expr("min(best).promo_id AS best_promo_id"),
            F.expr("min(best).allowance_pct AS allowance_pct"),
        )
    )
