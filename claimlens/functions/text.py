"""String cleaning and formatting helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)


def strip_spaces(column: str) -> Column:
    """Trim leading and trailing space separators, including non-breaking spaces."""
    is_ascii = F.expr(f"length({column}) = octet_length({column})")
    return F.when(is_ascii, F.trim(column)).otherwise(
        F.btrim(column, F.lit(SPACE_SEPARATORS))
    )


def normalize_code(column: str) -> Column:
    """Trim and uppercase a code so that formatting variants compare equal."""
    return F.upper(strip_spaces(column))


def names_where(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none match."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"nullif(concat_ws(',', {name_exprs}), '')")


def format_doubles(df: DataFrame) -> DataFrame:
    """Format double columns as plain decimal strings for export: 25000000.0 instead of 2.5E7."""

    def to_plain_string(name: str) -> Column:
        as_decimal = f"try_cast(`{name}` AS decimal(38, 18))"
        formatted = rf"regexp_replace(string({as_decimal}), r'(\.[0-9]+?)0*\z', '$1')"
        has_exponent = (
            f"`{name}` != 0 AND (abs(`{name}`) >= 1e7 OR abs(`{name}`) < 1e-3)"
        )
        return F.expr(
            f"if({has_exponent} AND {as_decimal} = `{name}`, {formatted}, string(`{name}`))"
        )

    return df.withColumns(
        {name: to_plain_string(name) for name, dtype in df.dtypes if dtype == "double"}
    )
