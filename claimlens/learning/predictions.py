"""Three classifiers, each trained on rows before a cutoff date and used to score later rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.learning import classifier
from claimlens.learning.evidence import DELIVERY_FLAGS, with_evidence
from claimlens.operators.joins import attach, lookup_dimension
from claimlens.operators.stacking import union_by_name
from claimlens.sources.storage import materialize

CUTOFF = date(2025, 7, 1)

# Feature names mapped to SQL expressions. None of them uses dispute or settlement outcomes.
RETAILER_FEATURES = {
    "retailer": "retailer_id",
    "aggressiveness": "deduction_aggressiveness",
}
VALIDITY_FEATURES = {
    **RETAILER_FEATURES,
    "evidence": "evidence_valid",
    "reason_and_evidence": "concat_ws('/', reason_code, evidence_valid)",
    "aggressiveness_without_evidence": "if(isnull(evidence_valid), deduction_aggressiveness, NULL)",
}
WIN_FEATURES = {
    **RETAILER_FEATURES,
    "verdict": "is_valid",
    "evidence": "evidence_valid",
    "reason": "reason_code",
    "reason_at_congested_dock": "if(congested, reason_code, NULL)",
    "doublings_of_amount": "rint(2 * log2(1 + deduction_amount)) / 2",
}
SHIPMENT_FEATURES = {
    **RETAILER_FEATURES,
    **{f"was_{flag}": flag for flag in DELIVERY_FLAGS},
    "warehouse": "warehouse_id",
    "dock": f"concat_ws('/', on_time, {rules.dock_congested()})",
}


def predict_claim_validity(
    claims: DataFrame, shipments: DataFrame, retailers: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each unreviewed, undated or recent claim is valid."""
    train_filter = f"isnotnull(is_valid) AND deduction_date < DATE '{cutoff}'"
    return _fit_and_predict(
        with_evidence(claims, shipments, retailers),
        VALIDITY_FEATURES,
        shown=["deduction_id", "deduction_date", "is_valid"],
        training=train_filter,
        scored=f"({train_filter}) IS NOT TRUE",
        name="valid_probability",
    )


def predict_dispute_win(
    claims: DataFrame, shipments: DataFrame, retailers: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of recovering money for each recent disputed or invalid claim."""
    disputable_claims = claims.filter("is_disputed OR NOT is_valid").withColumn(
        "won", F.expr("if(is_disputed, recovered_amount > 0, NULL)")
    )
    return _fit_and_predict(
        with_evidence(disputable_claims, shipments, retailers),
        WIN_FEATURES,
        shown=["deduction_id", "deduction_amount", "won"],
        training=f"is_disputed AND deduction_date < DATE '{cutoff}'",
        scored=f"deduction_date >= DATE '{cutoff}'",
        name="win_probability",
    )


def predict_shipment_deductions(
    shipments: DataFrame, claims: DataFrame, retailers: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each recent shipment incurs a claim.

    IDs with records on both sides of the cutoff are excluded from training to avoid label leakage.
    """
    is_recent = f"date(appointment_dt) >= DATE '{cutoff}'"
    flag_dfs = [
        claims.selectExpr("shipment_id", "true AS has_claim"),
        shipments.filter(is_recent).selectExpr("shipment_id", "true AS is_scored"),
    ]
    flag_aggs = [F.bool_or(flag).alias(flag) for flag in ("has_claim", "is_scored")]
    shipment_flags = union_by_name(flag_dfs).groupBy("shipment_id").agg(*flag_aggs)
    labelled_df = attach(shipments, shipment_flags, ["shipment_id"]).fillna(
        False, ["has_claim", "is_scored"]
    )
    return _fit_and_predict(
        lookup_dimension(
            labelled_df, retailers, "retailer_id", "deduction_aggressiveness"
        ),
        SHIPMENT_FEATURES,
        shown=["shipment_id", "retailer_id", "has_claim"],
        training=f"NOT ({is_recent} OR is_scored)",
        scored=is_recent,
        name="claim_probability",
    )


def _fit_and_predict(
    df: DataFrame,
    features: Mapping[str, str],
    shown: Sequence[str],
    training: str,
    scored: str,
    name: str,
) -> DataFrame:
    """Train on rows matching ``training`` and score the remaining rows matching ``scored``.

    ``shown`` lists the columns to pass through, with the ID first and the label last.
    """
    id_col, *_, label_col = shown
    features_df = materialize(
        df.filter(f"({training}) OR ({scored})").selectExpr(
            *shown,
            *(f"{expression} AS {feature}" for feature, expression in features.items()),
            f"({training}) IS TRUE AS in_training",
        )
    )
    model = classifier.fit(
        features_df.filter("in_training"), list(features), label_col, id_col
    )
    scoring_df = features_df.filter("NOT in_training")
    return classifier.with_probability(scoring_df, model, name).select(*shown, name)
