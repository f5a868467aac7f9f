"""Column expressions for click lines, users, lookup fields and event time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import CLICK_FIELDS

# An optional sign and digits: the only accepted spelling of a time_spent value.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A line holding only spaces and carriage returns carries no click.
BLANK_LINE = r"^[ \r]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Null for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))


def trimmed(c, chars: str = " ") -> Column:
    """Trim the given characters at both ends; an empty result is null."""
    return empty_to_null(F.trim(_col(c), F.lit(chars)))


def user_key(customer_ip="customer_ip") -> Column:
    """A user is the customer IP with spaces trimmed; empty means no user."""
    return trimmed(customer_ip, " ")


def lookup_field(c) -> Column:
    """Lookup text trimmed of spaces and carriage returns, empty as null."""
    return trimmed(c, " \r")


def int_or_null(text) -> Column:
    """INT value of an optional sign and digits; anything else is null."""
    t = _col(text)
    # try_cast turns values outside the INT range into null.
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def strip_one_cr(value) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(_col(value), r"\r\z", "")


def line_fields(value) -> Column:
    """Tab-separated fields of a line after dropping one trailing CR.

    Quotes are ordinary characters and trailing empty fields are kept.
    """
    return F.split(strip_one_cr(value), "\t", -1)


def is_blank_line(value) -> Column:
    """True for null lines and lines of only spaces and carriage returns."""
    return _col(value).isNull() | _col(value).rlike(BLANK_LINE)


def click_columns(fields: Column) -> list:
    """The nine typed click columns from an array of raw text fields.

    Fields are trimmed of spaces, empty fields are null, missing fields are
    null and extra fields are ignored.
    """
    out = []
    for i, name in enumerate(CLICK_FIELDS):
        raw = empty_to_null(F.trim(F.get(fields, i)))
        if name == "time_spent":
            raw = int_or_null(raw)
        out.append(raw.alias(name))
    return out


def event_time(access_date="access_date", access_time="access_time") -> Column:
    """UTC timestamp of yyyy-MM-dd and HH:mm:ss text, null when not valid.

    Two-digit fields are required, and impossible dates or times (such as
    '24:00:00' or February 30) give null. The session time zone never
    shifts the result.
    """
    d, t = _col(access_date), _col(access_time)
    ok = d.rlike(DATE_TEXT) & t.rlike(TIME_TEXT)
    sec = F.substring(t, 7, 2).cast("int")
    ts = F.try_make_timestamp(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 6, 2).cast("int"),
        F.substring(d, 9, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        sec,
        F.lit("UTC"),
    )
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(ok & (sec < 60), ts)


def click_date(access_date="access_date") -> Column:
    """The access date as a DATE when it is a valid yyyy-MM-dd date."""
    d = _col(access_date)
    return F.when(d.rlike(DATE_TEXT), F.try_to_date(d, "yyyy-MM-dd"))
