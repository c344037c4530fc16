"""Claim-level outlier detection within peer groups.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012) with one histogram per peer
group. It needs no labels or pairwise comparisons, and scores can be attributed to features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.learning.evidence import with_evidence
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.ordering import ascending, with_row_number
from claimlens.sources.storage import materialize

# Maps each feature to its peer group column and histogram bin expression. A null feature has no
# bin and does not contribute to the score.
OUTLIER_FEATURES = {
    "amount": ("reason_code", "floor(log2(1 + deduction_amount))"),
    "invoice_share": (
        "reason_code",
        "floor(log2(try_divide(deduction_amount, invoice_amount)))",
    ),
    "timing": ("retailer_id", "int(sign(days_after) * log2(1 + abs(days_after)))"),
    "reason": ("retailer_id", "reason_code"),
    "evidence": ("reason_code", "array(has_shipment, evidence_valid, is_valid)"),
}

OUTPUT_COLUMNS = (
    "deduction_id",
    "shipment_id",
    "retailer_id",
    "retailer_name",
    "reason_code",
    "deduction_date",
    "deduction_amount",
    "invoice_amount",
    "days_after",
    "is_valid",
    "has_shipment",
    "evidence_valid",
)


def unusual_claims(
    claims: DataFrame, shipments: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Deduplicate claims and rank them by descending outlier score.

    Each feature's score is the log ratio of the peer group's largest bin count to the count of the
    claim's bin. ``oddness`` is the sum, and ``oddest_aspect`` names the highest-scoring feature.
    """
    binned_df = materialize(
        with_evidence(claims, shipments, retailers).select(*OUTPUT_COLUMNS).distinct()
    )
    binned_df = binned_df.selectExpr(
        "*",
        *(
            f"struct('{name}' AS aspect, {peer_col} AS peers, string({bin_expr}) AS bin) AS {name}_cell"
            for name, (peer_col, bin_expr) in OUTLIER_FEATURES.items()
        ),
    )
    bin_counts = (
        binned_df.select(
            F.explode(F.array(*(f"{name}_cell" for name in OUTLIER_FEATURES))).alias(
                "cell"
            )
        )
        .filter("isnotnull(cell.bin)")
        .groupBy("cell")
        .count()
        .withColumn("histogram", F.struct("cell.aspect", "cell.peers"))
    )
    max_counts = bin_counts.groupBy("histogram").agg(F.max("count").alias("most"))
    bin_scores = materialize(
        bin_counts.join(max_counts, "histogram").selectExpr(
            "cell", "ln(most / count) AS score"
        )
    )

    for name in OUTLIER_FEATURES:
        score_lookup = bin_scores.withColumnRenamed("cell", f"{name}_cell")
        binned_df = lookup_dimension(
            binned_df, score_lookup, f"{name}_cell", f"score AS {name}_score"
        )
    score_exprs = {name: f"zeroifnull({name}_score)" for name in OUTLIER_FEATURES}
    score_structs = ", ".join(
        f"struct({expr} AS score, '{name}' AS name)"
        for name, expr in score_exprs.items()
    )
    scored_df = binned_df.selectExpr(
        *OUTPUT_COLUMNS,
        f"{' + '.join(score_exprs.values())} AS oddness",
        f"if(oddness > 0, greatest({score_structs}).name, NULL) AS oddest_aspect",
    )
    sort_keys = [
        F.desc("oddness"),
        F.desc("deduction_amount"),
        *ascending(*OUTPUT_COLUMNS),
    ]
    return with_row_number(scored_df, sort_keys, "bigint")
