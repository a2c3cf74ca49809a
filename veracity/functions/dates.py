"""Publication dates written in many formats, parsed into a timestamp at midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leading date-like token of a raw date string; trailing text (a time of day, a space) is ignored.
LEADING_DATE = r"^([A-Za-z]+ [0-9]{1,2}, [0-9]{4}|[0-9]+[-/][0-9A-Za-z]+[-/][0-9]+)"

# Accepted formats, tried in this order; the first that yields a real calendar day wins.
# Each is (Spark datetime pattern, the shape the token must have for that pattern).
DATE_FORMATS = [
    ("MMM d, yyyy", r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"),
    ("MMMM d, yyyy", r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("M-d-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d-MMM-yy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"),
    ("d-MMM-yyyy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"),
]

# Two-digit years map into the hundred years starting here (47 -> 1947, 46 -> 2046).
TWO_DIGIT_YEAR_START = 1947


def _two_digit_year_token(token: Column, pivot_start: int) -> Column:
    """Rewrite ``d-MMM-yy`` as ``d-MMM-yyyy`` using a fixed hundred-year window."""
    yy = F.substring(token, -2, 2).cast("int")
    century_cut = pivot_start % 100
    base = pivot_start - century_cut
    year = F.when(yy >= century_cut, yy + base).otherwise(yy + base + 100)
    return F.concat(F.regexp_replace(token, r"[0-9]{2}$", ""), F.lpad(year.cast("string"), 4, "0"))


def parse_date(col: Column | str, pivot_start: int = TWO_DIGIT_YEAR_START) -> Column:
    """Parse a raw date string; null when no format fits or the day does not exist.

    Month names ignore case. A leading space, or text that does not start with a date, gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    token = F.regexp_extract(c, LEADING_DATE, 1)
    attempts = []
    for pattern, shape in DATE_FORMATS:
        if pattern == "d-MMM-yy":
            parsed = F.try_to_timestamp(_two_digit_year_token(token, pivot_start), F.lit("d-MMM-yyyy"))
        else:
            parsed = F.try_to_timestamp(token, F.lit(pattern))
        attempts.append(F.when(token.rlike(shape), parsed))
    return F.coalesce(*attempts)


def add_calendar(df, date_col: str = "date"):
    """Month (``MM``), year (``yyyy``) and year-month (``yyyy-MM``) strings of the date; null for null."""
    d = F.col(date_col)
    return (
        df.withColumn("month", F.date_format(d, "MM"))
        .withColumn("year", F.date_format(d, "yyyy"))
        .withColumn("year_month", F.date_format(d, "yyyy-MM"))
    )
