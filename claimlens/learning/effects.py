"""Estimate the effect of each retailer, warehouse, carrier and SKU on shipment deductions.

A warehouse can look bad only because it serves an aggressive retailer. A ridge regression of each
shipment's loss on all four factors at once controls for this confounding.

One pass over the facts counts co-occurrences of factor members. These counts form the sparse matrix
of the normal equations, which are solved by conjugate gradient. The matrix and vectors are
DataFrames, so factors can have any cardinality, and each iteration collects only a few sums per
factor to the driver.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import money_sum
from claimlens.models.pairing import with_claim_totals
from claimlens.operators.joins import lookup_dimension
from claimlens.operators.stacking import union_and_sum
from claimlens.sources.storage import materialize

FACTORS = ("retailer", "warehouse", "carrier", "sku")


def leakage_driver_effects(
    shipments: DataFrame,
    claims: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-11,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Return each factor member's mean loss per shipment, raw and adjusted for the other factors.

    ``penalty`` is the L2 regularization strength. Null is treated as a separate member. Raises
    ``RuntimeError`` if the relative residual does not reach ``tolerance`` in ``max_iterations``.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    pairs = materialize(_aggregate_member_pairs(shipments, claims))
    # A member's shipments are counted once for each other factor, so divide that out.
    num_other_factors = len(FACTORS) - 1
    members = materialize(
        pairs.groupBy("member").agg(
            F.expr(f"sum(shipments) div {num_other_factors} AS shipments"),
            (money_sum("loss") / num_other_factors).alias("loss"),
        )
    )
    num_shipments, total_loss = (
        members.filter(_is_factor(FACTORS[0]))
        .selectExpr("sum(shipments)", "sum(loss)")
        .first()
    )
    num_shipments = num_shipments or 1
    total_loss = total_loss or 0.0
    effects = _solve_effects(
        pairs,
        members,
        num_shipments,
        total_loss / num_shipments,
        penalty,
        tolerance,
        max_iterations,
    )
    explained_loss = effects.selectExpr("zeroifnull(sum(shipments * effect))").first()[
        0
    ]
    return effects.select(
        "member.*",
        "shipments",
        F.expr("loss / shipments AS raw_amount"),
        (F.col("effect") + (total_loss - explained_loss) / num_shipments).alias(
            "adjusted_amount"
        ),
    )


def _aggregate_member_pairs(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate shipment count and loss for each co-occurring (``member``, ``other``) pair."""
    losses = with_claim_totals(
        shipments, claims, money_sum("deduction_amount").alias("loss")
    ).withColumnsRenamed({f"{factor}_id": factor for factor in FACTORS})

    def build_member_struct(factor: str) -> Column:
        member = F.struct(
            F.lit(factor).alias("factor"), F.col(factor).alias("member_id")
        )
        return F.when(F.grouping(factor) == 0, member)

    return (
        losses.groupingSets(list(combinations(FACTORS, 2)), *FACTORS)
        .agg(
            F.array_compact(F.array(*map(build_member_struct, FACTORS))).alias("two"),
            F.count("*").alias("shipments"),
            money_sum("loss").alias("loss"),
        )
        .selectExpr("posexplode(two) AS (place, member)", "*")
        .selectExpr("member", "two[1 - place] AS other", "shipments", "loss")
    )


def _solve_effects(
    pairs: DataFrame,
    members: DataFrame,
    num_shipments: int,
    mean_loss: float,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for each member's ``effect`` using Jacobi-preconditioned conjugate gradient.

    Centring eliminates the intercept. Each factor's effects are known to sum to 0, so search
    directions are restricted to that subspace, which removes the slowest-converging components.
    """
    shipments, residual, direction = map(F.col, ("shipments", "residual", "direction"))
    diagonal = shipments + penalty
    initial_values = {"effect": F.lit(0.0), "direction": F.lit(0.0)}
    state = members.withColumns(
        {**initial_values, "residual": F.col("loss") - shipments * mean_loss}
    )
    offset = F.sum(residual / diagonal) / F.sum(1 / diagonal)
    squared_norm = F.sum(residual * residual / diagonal) - offset * F.sum(
        residual / diagonal
    )
    matvec = diagonal * direction + F.col("neighbours")
    squared_norms = []
    for _ in range(max_iterations):
        factor_stats = (
            state.groupBy("member.factor").agg(offset, squared_norm).collect()
        )
        squared_norms.append(sum(row[2] for row in factor_stats))
        if squared_norms[-1] <= tolerance**2 * max(squared_norms[0], mean_loss**2):
            return state

        offsets = F.coalesce(
            *(F.when(_is_factor(factor), value) for factor, value, _ in factor_stats)
        )
        beta = squared_norms[-1] / squared_norms[-2] if len(squared_norms) > 1 else 0.0
        state = state.withColumn("residual", residual - offsets)
        state = state.withColumn("direction", residual / diagonal + direction * beta)
        state = materialize(_with_neighbour_sums(state, pairs))
        curvature, weighted_sum = state.agg(
            F.sum(direction * matvec), F.sum(direction * shipments)
        ).first()
        step_size = squared_norms[-1] / (curvature - weighted_sum**2 / num_shipments)
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": residual
                - (matvec - shipments * (weighted_sum / num_shipments)) * step_size,
            }
        ).drop("neighbours")
    raise RuntimeError(f"The effects did not converge in {max_iterations} iterations")


def _with_neighbour_sums(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the sum of co-occurring members' search directions, weighted by shared shipments."""
    joined_df = lookup_dimension(
        pairs, state.withColumnRenamed("member", "other"), "other", "direction"
    )
    contributions = joined_df.selectExpr(
        "member", "shipments * direction AS neighbours"
    )
    return union_and_sum([state, contributions], ["member"])


def _is_factor(factor: str) -> Column:
    return F.col("member.factor") == factor
