"""Business rules for classifying claims.

Each rule references the standard claim and shipment columns by name. A claim is invalid only when
``is_valid`` is false: an unreviewed claim is neither valid nor invalid, and a condition that
evaluates to null does not match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.exact import round_half_up

# Reason codes by root cause. Every other code falls under "Other".
ROOT_CAUSES = {
    "OTIF": ("OTIF-LATE", "OTIF-INFULL"),
    "Compliance": ("ASN-MISSING", "EDI-ERROR", "LABEL-NONCOMP"),
    "Fulfillment": ("SHORT-SHIP", "DAMAGE"),
    "Promotional": ("PROMO-DISCREP",),
}
OTHER_CAUSE = "Other"
OTIF_REASONS = ROOT_CAUSES["OTIF"]
PROMOTION_REASONS = ROOT_CAUSES["Promotional"]

# Reason codes attributed to the retailer (for invalid claims) or the supplier (for valid claims).
RETAILER_REASONS = ("EDI-ERROR", "PROMO-DISCREP")
SUPPLIER_REASONS = ("ASN-MISSING", "LABEL-NONCOMP", "SHORT-SHIP")

# Minimum dock delay at which a missed appointment is attributed to the retailer.
CONGESTION_HOURS = 2

# Claim amount thresholds for dispute priority and for flagging high-value claims.
HIGH_PRIORITY_AMOUNT = 1000
MEDIUM_PRIORITY_AMOUNT = 400
HIGH_VALUE_AMOUNT = 500

# Deduction frequency relative to the warranted rate, by retailer aggressiveness level.
AGGRESSIVENESS_MULTIPLIERS = {"low": 0.8, "medium": 1.0, "high": 1.3, "very_high": 1.6}

# Leakage score weights, in order: deduction rate, unrecovered share, invalid rate.
LEAKAGE_WEIGHTS = (0.4, 0.3, 0.3)


def has_reason(codes: Sequence[str]) -> str:
    """Return a SQL predicate matching claims whose reason code is in ``codes``."""
    return f"reason_code IN ({', '.join(map(repr, codes))})"


def root_cause_bucket() -> Column:
    """Map the reason code to its root cause category."""
    cases = " ".join(
        f"WHEN {has_reason(codes)} THEN '{cause}'"
        for cause, codes in ROOT_CAUSES.items()
    )
    return F.expr(f"CASE {cases} ELSE '{OTHER_CAUSE}' END")


def dock_congested(congestion_hours: float = CONGESTION_HOURS) -> str:
    """Return a SQL predicate matching dock delays of at least ``congestion_hours``."""
    return f"dock_delay_hours >= {congestion_hours}"


def retailer_caused(congested: str = dock_congested()) -> Column:
    """Flag invalid claims caused by the retailer's paperwork errors or dock congestion."""
    retailer_fault = f"{has_reason(RETAILER_REASONS)} OR ({has_reason(OTIF_REASONS)} AND ({congested}))"
    return F.expr(f"(NOT is_valid AND ({retailer_fault})) IS TRUE")


def supplier_caused() -> Column:
    """Flag valid claims caused by a missing ASN, non-compliant label or short shipment."""
    return F.expr(f"(is_valid AND {has_reason(SUPPLIER_REASONS)}) IS TRUE")


def dispute_outcome() -> Column:
    """Label claims ``won``, ``lost``, ``not_disputed`` (awaiting dispute) or else ``accepted``."""
    return (
        F.when(F.expr("is_disputed AND recovered_amount > 0"), "won")
        .when(F.expr("is_disputed AND zeroifnull(recovered_amount) = 0"), "lost")
        .when(awaits_dispute(), "not_disputed")
        .otherwise("accepted")
    )


def awaits_dispute() -> Column:
    """Flag claims explicitly marked as both invalid and undisputed."""
    return F.expr("is_valid = false AND is_disputed = false")


def priority_by_amount(
    high_threshold: float = HIGH_PRIORITY_AMOUNT,
    medium_threshold: float = MEDIUM_PRIORITY_AMOUNT,
) -> Column:
    """Assign a dispute priority tier based on the deduction amount."""
    return (
        F.when(F.expr(f"deduction_amount >= {high_threshold}"), "P1_high")
        .when(F.expr(f"deduction_amount >= {medium_threshold}"), "P2_medium")
        .otherwise("P3_low")
    )


def dispute_priority(
    high_threshold: float = HIGH_PRIORITY_AMOUNT,
    medium_threshold: float = MEDIUM_PRIORITY_AMOUNT,
) -> Column:
    """Return the priority tier for invalid claims, and null for all others."""
    return F.when(
        F.expr("NOT is_valid"), priority_by_amount(high_threshold, medium_threshold)
    )


def evidence_conditions(congestion_hours: float = CONGESTION_HOURS) -> dict[str, str]:
    """Map each verifiable reason code to the shipment predicate that supports the claim."""
    return {
        "OTIF-LATE": f"NOT (on_time OR {dock_congested(congestion_hours)})",
        "OTIF-INFULL": "NOT delivered_in_full",
        "ASN-MISSING": "NOT asn_submitted",
        "LABEL-NONCOMP": "NOT label_compliant",
        "SHORT-SHIP": "fill_rate < 1",
    }


def evidence_valid(congestion_hours: float = CONGESTION_HOURS) -> Column:
    """Return whether the shipment record supports the claim, or null if inconclusive."""
    cases = " ".join(
        f"WHEN '{code}' THEN {cond}"
        for code, cond in evidence_conditions(congestion_hours).items()
    )
    return F.expr(f"CASE reason_code {cases} END")


def aggressiveness_multiplier() -> Column:
    """Look up the retailer's level in :data:`AGGRESSIVENESS_MULTIPLIERS`. Null if unknown."""
    cases = " ".join(
        f"WHEN '{level}' THEN {factor}d"
        for level, factor in AGGRESSIVENESS_MULTIPLIERS.items()
    )
    return F.expr(f"CASE deduction_aggressiveness {cases} END")


def leakage_score(weights: Sequence[float] = LEAKAGE_WEIGHTS) -> Column:
    """Combine a retailer's three rates into a weighted leakage score. Null rates count as 0."""
    deduction_rate, recovery_rate, invalid_rate = (
        f"cast(zeroifnull({rate_col}) AS decimal(30, 2))"
        for rate_col in ("deduction_rate_pct", "recovery_rate_pct", "invalid_rate_pct")
    )
    terms = zip(
        weights, (deduction_rate, f"(100 - {recovery_rate})", invalid_rate), strict=True
    )
    return round_half_up(" + ".join(f"{weight} * {term}" for weight, term in terms), 1)


def unrecovered_opportunity(invalid_amount: str, recovered_amount: str) -> Column:
    """Return the invalid amount minus the recovered amount, rounded to whole units."""
    return round_half_up(f"{invalid_amount} - {recovered_amount}")


def trend_direction(change: str) -> Column:
    """Return ``worse`` if the loss increased, else ``better`` (including zero or null change)."""
    return F.expr(f"if({change} > 0, 'worse', 'better')")


def contradicts(derived: str, recorded: str) -> Column:
    """Flag rows where the derived value is non-null and the recorded value differs or is null."""
    return F.expr(f"isnotnull({derived}) AND {derived} IS DISTINCT FROM {recorded}")
