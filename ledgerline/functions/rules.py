"""Cleansing and parsing rules for single columns.

Every rule maps a Column to a Column using built-in Spark expressions only, so
rules stay inside whole-stage code generation and can be combined freely in one
``select``. NULL in gives NULL out for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local part, "@", domain, ".", top-level domain of two or more letters; one
# trailing line feed is tolerated, anything else after the domain is not.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"

# A day-first calendar date: one or two digits for day and month, four for the year.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Text that reads as a floating-point number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, or NaN / infinity words;
# surrounding whitespace is ignored.
NUMBER_SHAPE = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))\s*\z"
)

PHONE_EXTENSION_SPLIT = "[xX]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_key(c: Column | str) -> Column:
    """True when a key is NULL or holds only U+0020 spaces (or nothing)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def present_key(c: Column | str) -> Column:
    """True when a key is not NULL and not empty after removing outer spaces.

    The key itself is not trimmed: a tab-only key or a space-led key is present.
    """
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def phone_extension(c: Column | str) -> Column:
    """Text between the first ``x``/``X`` and the next one (or the end); NULL without one."""
    return F.get(F.split(_col(c), PHONE_EXTENSION_SPLIT), 1)


def clean_phone(c: Column | str) -> Column:
    """Digits of the part before the first ``x``/``X`` if there are exactly 10 or 13."""
    digits = F.regexp_replace(F.get(F.split(_col(c), PHONE_EXTENSION_SPLIT), 0), "[^0-9]", "")
    return F.when(F.length(digits).isin(10, 13), digits)


def clean_name(c: Column | str) -> Column:
    """Trim spaces, collapse whitespace runs, then keep only ASCII letters, whitespace and '."""
    collapsed = F.regexp_replace(F.trim(_col(c)), r"\s+", " ")
    return F.regexp_replace(collapsed, r"[^a-zA-Z\s']", "")


def validate_email(c: Column | str) -> Column:
    """The value unchanged when it is a well-formed address, else NULL."""
    c = _col(c)
    return F.when(c.rlike(EMAIL_PATTERN), c)


def normalize_postal_code(c: Column | str) -> Column:
    """Four characters gain a leading zero, five stay, anything else is NULL."""
    s = _col(c).cast("string")
    return F.when(F.length(s) == 4, F.lpad(s, 5, "0")).when(F.length(s) == 5, s)


def read_number(c: Column | str) -> Column:
    """Text that reads as a floating-point number, as a double; otherwise NULL."""
    s = _col(c).cast("string")
    return F.when(s.rlike(NUMBER_SHAPE), s.try_cast("double"))


def clean_price(c: Column | str) -> Column:
    """A unit price that reads as a number above zero (NaN counts as above), else NULL."""
    p = read_number(c)
    return F.when(p > F.lit(0.0), p)


def parse_day_first(c: Column | str) -> Column:
    """A real calendar date written d/M/yyyy; any other text gives NULL."""
    s = _col(c)
    day, month = F.substring_index(s, "/", 1), F.substring_index(F.substring_index(s, "/", 2), "/", -1)
    # Put in the order of a plain date, which Spark reads faster than text in a given format.
    return F.when(s.rlike(DAY_FIRST_SHAPE), F.concat_ws("-", F.substring(s, -4, 4), month, day).try_cast("date"))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round halves away from zero on the shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(c), scale)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_midnight_micros(d: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(86_400_000_000)
