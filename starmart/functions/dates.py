"""Parse order dates and extract date parts, independent of time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_MONTH_FIRST_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: Column) -> Column:
    """Strictly parse M/D/YYYY (zero-padding optional) or YYYY-MM-DD; return null otherwise."""
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat_ws("-", F.substring(text, -4, 4), month_day)
    year_first = F.when(text.rlike(_MONTH_FIRST_PATTERN), reordered).when(
        text.rlike(_YEAR_FIRST_PATTERN), text
    )
    return year_first.try_cast("date")


def is_invalid_date(text: Column) -> Column:
    """Check whether the text is non-null but cannot be parsed as a date."""
    return text.isNotNull() & parse_date(text).isNull()


def month_name(month: Column) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.get(F.lit(list(MONTH_NAMES)), month - 1)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the date dimension's calendar columns for a date."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_name": month_name(F.month(date)),
        "quarter": F.quarter(date),
        "day": F.dayofmonth(date),
    }
