"""Audit of retailer deductions against the maximum penalty rate for each reason code."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import count_where, money_sum, rounded_share
from claimlens.functions.rules import AGGRESSIVENESS_MULTIPLIERS
from claimlens.operators.joins import lookup_dimension

# Maximum penalty per reason, as a fraction of the invoice, for a retailer of medium aggressiveness.
MAX_PENALTY_RATES = {
    "OTIF-LATE": 0.04,
    "OTIF-INFULL": 0.03,
    "ASN-MISSING": 0.02,
    "LABEL-NONCOMP": 0.015,
    "EDI-ERROR": 0.01,
    "SHORT-SHIP": 0.05,
    "DAMAGE": 0.04,
    "PROMO-DISCREP": 0.08,
}


def penalty_rate_audit(
    claims: DataFrame,
    retailers: DataFrame,
    max_rates: Mapping[str, float] = MAX_PENALTY_RATES,
) -> DataFrame:
    """Count claims over their penalty limit and sum the excess, per retailer and reason.

    The ceiling rate is the reason's maximum rate times the retailer's aggressiveness multiplier.
    Only claims with a ceiling rate and a positive invoice amount are checked. The limit is the
    invoice amount times the ceiling rate, rounded to cents.
    """
    base_rate = _lookup_decimal("reason_code", max_rates)
    multiplier = _lookup_decimal("deduction_aggressiveness", AGGRESSIVENESS_MULTIPLIERS)
    is_auditable = "isnotnull(ceiling_rate) AND invoice_amount > 0"
    exceeds_limit = f"{is_auditable} AND deduction_amount > limit_amount"
    total_charged, total_invoiced = (
        money_sum(name, is_auditable) for name in ("deduction_amount", "invoice_amount")
    )
    return (
        lookup_dimension(claims, retailers, "retailer_id", "deduction_aggressiveness")
        .withColumn("ceiling_rate", (base_rate * multiplier).cast("double"))
        .withColumn("limit_amount", rounded_share("invoice_amount", "ceiling_rate"))
        .groupBy("retailer_id", "reason_code", "ceiling_rate")
        .agg(
            F.count("*").alias("claims"),
            count_where(is_auditable).alias("checked_claims"),
            F.try_divide(total_charged, total_invoiced).alias("charged_rate"),
            count_where(exceeds_limit).alias("over_claims"),
            money_sum("(deduction_amount - limit_amount)", where=exceeds_limit).alias(
                "excess_amount"
            ),
        )
    )


def _lookup_decimal(column: str, mapping: Mapping[str, float]) -> Column:
    cases = (
        F.when(F.col(column) == key, F.expr(str(value)))
        for key, value in mapping.items()
    )
    return F.coalesce(*cases)
