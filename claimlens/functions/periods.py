"""Calendar and fiscal period expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_LABEL_PATTERN = r"\AFY[0-9]{4}Q[1-4]\z"


def period_start(timestamp: str, period: str) -> Column:
    """Truncate a date or timestamp to its ``week`` (Monday), ``month`` or ``quarter`` start date."""
    return F.expr(f"trunc(date({timestamp}), '{period}')")


def fiscal_quarter(timestamp: str) -> Column:
    """Return the calendar quarter label, such as ``FY2025Q2``."""
    return F.expr(f"concat('FY', year({timestamp}), 'Q', quarter({timestamp}))")


def fiscal_month(timestamp: str) -> Column:
    """Return the calendar month label, such as ``2025-05``."""
    return F.expr(
        f"concat(lpad(year({timestamp}), 4, '0'), '-', lpad(month({timestamp}), 2, '0'))"
    )


def quarter_number(label: str) -> Column:
    """Parse a label such as ``FY2025Q2`` into quarters since year 0. Return null if malformed."""
    quarter_index = F.expr(
        f"4 * int(substr({label}, 3, 4)) + int(substr({label}, 8)) - 1"
    )
    return F.when(F.rlike(label, F.lit(QUARTER_LABEL_PATTERN)), quarter_index)


def quarter_label(quarter_index: str) -> Column:
    """Format a quarter index as a label. This is the inverse of :func:`quarter_number`."""
    return F.expr(
        f"format_string('FY%04dQ%d', ({quarter_index}) div 4, ({quarter_index}) % 4 + 1)"
    )


def minutes_between(start: str, end: str) -> Column:
    """Return signed wall-clock minutes from ``start`` to ``end``, truncating both to the minute."""

    def to_epoch_minutes(timestamp: str) -> str:
        return f"(unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"

    return F.expr(f"{to_epoch_minutes(end)} - {to_epoch_minutes(start)}")


def calendar_months_between(start: str, end: str) -> Column:
    """Return signed calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.expr(f"12 * (year({end}) - year({start})) + month({end}) - month({start})")
