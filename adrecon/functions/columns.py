"""Scalar column helpers.

Each returns a ``Column`` built only from Spark built-ins, so expressions stay
inside whole-stage code generation and never cross into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adrecon.schemas import MONEY

# Month label used as the plan/delivery join key, e.g. 'Jul-2024'.
MONTH_LABEL_FORMAT = "MMM-yyyy"

# Campaigns whose name contains this text (any letter case) are search
# campaigns and are never costed.
SEARCH_CAMPAIGN_TEXT = "dart search"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(date_col) -> Column:
    """English three-letter month, hyphen, four-digit year: 'Jul-2024'."""
    return F.date_format(_col(date_col), MONTH_LABEL_FORMAT)


def days_in_month(date_col) -> Column:
    """Number of days in the calendar month of a date, leap years included."""
    return F.dayofmonth(F.last_day(_col(date_col)))


def enum_text(c) -> Column:
    """Enum text as the planning and ad-server databases compare it:
    letter case ignored and trailing blanks dropped."""
    return F.lower(F.rtrim(_col(c)))


def is_search_campaign(campaign) -> Column:
    """True when the campaign name contains the search marker in any case.

    NULL stays NULL, so ``~is_search_campaign(c)`` alone keeps no NULL name.
    """
    return F.lower(_col(campaign)).contains(SEARCH_CAMPAIGN_TEXT)


def parse_long(text) -> Column:
    """Text to BIGINT; '123.0' (a float-formatted integer) reads as 123.

    Empty text and anything that is not an integer give NULL.
    """
    return F.regexp_extract(_col(text), "^(-?[0-9]+)(\\.0*)?$", 1).try_cast("bigint")


def parse_money(text) -> Column:
    """Text to DECIMAL(18,4); unparseable or empty text gives NULL."""
    return _col(text).try_cast(MONEY)


def parse_date(text) -> Column:
    """Text written exactly 'yyyy-MM-dd' to DATE; any other form and invalid
    calendar dates give NULL."""
    text = _col(text)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def report_file_name(file_id, file_name, fmt) -> Column:
    """Local name of a report file: its name, or its id when the name is
    NULL or empty, then '.csv' for CSV files and '.xml' for anything else."""
    base = F.coalesce(F.nullif(_col(file_name), F.lit("")), _col(file_id))
    ext = F.when(_col(fmt) == "CSV", F.lit(".csv")).otherwise(F.lit(".xml"))
    return F.when(base.isNotNull(), F.concat(base, ext))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
