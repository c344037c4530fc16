"""Order-independent sums and exactly rounded ratios.

A double is treated as the decimal value of its string representation. Floating-point sums vary
slightly with partitioning, which can change a rounded result between runs. Casting every row to
decimal avoids that but is several times slower, so these sums add typical values as integers and
fall back to decimals only for high-precision or very large values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Preserves every digit of doubles from 0.1 up. Totals beyond 1e20 raise an overflow error.
EXACT_DECIMAL_TYPE = "decimal(37, 17)"


def _null_unless(value: str, where: str | None) -> str:
    return f"if({where}, {value}, NULL)" if where else f"({value})"


def count_where(condition: str) -> Column:
    """Count the rows that satisfy ``condition``, treating null as false."""
    return F.expr(f"count_if({condition})")


def exact_sum(value: str, where: str | None = None) -> Column:
    """Return the unrounded decimal sum of raw values, or null if there are no values to sum."""
    value = _null_unless(value, where)
    is_fast_path = f"abs({value}) < 1e7 AND rint({value} * 1e6) / 1e6 = {value}"
    fast_path_value = f"if({is_fast_path}, {value}, {value} * 0)"
    integer_part = f"bigint({fast_path_value})"
    millionths = f"bigint(rint(({fast_path_value} - {integer_part}) * 1e6))"
    # Both guards are needed: Spark casts before filtering, and even adding a null repacks the sum.
    fallback_sum = f"sum(cast(if({is_fast_path}, NULL, {value}) AS {EXACT_DECIMAL_TYPE})) FILTER (WHERE NOT ({is_fast_path}))"
    return F.expr(
        f"cast(cast(sum({integer_part}) + sum({millionths}) * 0.000001 AS {EXACT_DECIMAL_TYPE})"
        f" + cast(zeroifnull({fallback_sum}) AS {EXACT_DECIMAL_TYPE}) AS {EXACT_DECIMAL_TYPE})"
    )


def to_cents(value: str) -> Column:
    """Convert a two-decimal amount to whole cents, which can be summed exactly as doubles."""
    return F.expr(f"rint(({value}) * 100)")


def money_sum(value: str, where: str | None = None, times: str = "1") -> Column:
    """Sum two-decimal amounts weighted by ``times``. Return zero if there are no values to sum.

    The result is a double that is exact to the cent up to 9e13 and does not overflow beyond that.
    """
    return F.expr(
        f"coalesce(sum(rint({_null_unless(value, where)} * 100) * ({times})), 0) / 100"
    )


def round_half_up(value: str, places: int = 0) -> Column:
    """Round a decimal or double half away from zero and return it as a double."""
    return F.expr(f"double(round({value}, {places}))")


def round_if_needed(value: str, places: int) -> Column:
    """Round like :func:`round_half_up`, optimized for doubles that are usually already rounded.

    Spark rounds a double via its string representation. Already rounded values skip that
    conversion and only have zero added, which normalizes -0.0 to 0.0.
    """
    is_rounded = f"rint({value} * 1e{places}) / 1e{places} = {value}"
    return F.expr(f"if({is_rounded}, {value} + 0, round({value}, {places}))")


def ratio(numerator: str, denominator: str, places: int, scale: int = 1) -> Column:
    """Compute ``scale * numerator / denominator``, rounded half away from zero.

    Integer division with one guard digit makes the rounding exact. Results too large for that use
    double division, as they have no places left to round. A zero divisor returns null.
    """
    precision_factor = 10 ** (places + 1)
    divisor = f"nullif(cast({denominator} AS {EXACT_DECIMAL_TYPE}), 0)"
    # Scaling uses up to 7 of a decimal's 38 digits, so numerators from 1e14 up keep fewer places.
    high_scale_quotient, low_scale_quotient = (
        f"try_cast({numerator} AS decimal(31, {decimal_scale})) * {scale * precision_factor} div {divisor}"
        for decimal_scale in (17, 10)
    )
    approx_ratio = f"try_divide({scale} * double({numerator}), double({denominator}))"
    exact_ratio = f"round(coalesce({high_scale_quotient}, {low_scale_quotient}), -1) / {precision_factor}"
    return F.expr(
        f"if(abs({approx_ratio}) < {1e18 / precision_factor:e}, {exact_ratio}, {approx_ratio})"
    )


def rounded_share(amount: str, fraction: str) -> Column:
    """Multiply a two-decimal amount by a fraction and round the exact product to cents."""
    exact_product = f"try_cast({amount} AS decimal(17, 2)) * try_cast({fraction} AS decimal(20, 19))"
    fallback_product = f"try_cast({amount} AS decimal(17, 2)) * try_cast({fraction} AS decimal(20, 15))"
    return F.coalesce(
        *(
            round_half_up(product, 2)
            for product in (exact_product, fallback_product, f"{amount} * {fraction}")
        )
    )


def percent(part: str, total: str, places: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, optionally rounded. Null if ``total`` is 0."""
    if places is None:
        return F.expr(f"try_divide(100 * double({part}), {total})")
    return ratio(part, total, places, scale=100)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used in published results."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_columns})
