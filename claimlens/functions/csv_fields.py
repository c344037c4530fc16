"""Strict field splitting and type parsing for individual CSV lines.

Spark's CSV reader is permissive: it accepts ``NaN``, ``1e5`` and ``5d`` as numbers and repairs
malformed quoting. Input files are validated against the formats below, so that a malformed value
is quarantined rather than silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from recursing on long free text.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\n]*+'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each data type.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, keeping empty strings. Return null on invalid quoting."""
    return F.expr(rf"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN concat({line}, ',') RLIKE r'\A(?:(?:{_FIELD_PATTERN}),)++\z' THEN transform(
                regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),'),
                field -> if(
                    startswith(field, '"'),
                    replace(substr(field, 2, length(field) - 2), '""', '"'),
                    field
                )
            )
        END
        """)


def matches_type_format(text: str, type_name: str) -> str:
    """Return a SQL predicate that checks whether ``text`` fully matches the type's format."""
    return rf"{text} RLIKE r'\A{TYPE_PATTERNS[type_name]}\z'"


def parse_field(text: str, type_name: str) -> Column:
    """Parse a field as the given type. Return null if it is empty or invalid."""
    if type_name == "string":
        return F.expr(f"nullif({text}, '')")
    return F.expr(
        f"if({matches_type_format(text, type_name)}, try_cast({text} AS {type_name}), NULL)"
    )
