"""Strict text parsers for landed CSV fields.

Each returns NULL for text it does not accept instead of raising, so a bad
value never fails a job under ANSI mode.  They do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudscope.functions.columns import col_

# Plain decimal number with optional sign and exponent: "12.50", "-5", ".5", "1e3".
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Integer, optionally followed by a fraction of zeros: "1", "0.0", "-2.00".
ZERO_FRACTION_INT_PATTERN = r"^([+-]?[0-9]+)([.]0+)?$"
# Integer, optionally followed by any fraction, which is cut off: "720", "720.9", "720.".
TRUNCATED_INT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"
# ISO-8601 date and time with 'T' or one space, optional fraction and offset.
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}([.][0-9]{1,6})?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_missing_text(c: str | Column) -> Column:
    """True for NULL text or text that is empty after trimming white space."""
    c = col_(c)
    return c.isNull() | (strip_space(c) == "")


def parse_decimal(c: str | Column) -> Column:
    """Decimal text (surrounding white space ignored) to a finite double, else NULL."""
    text = strip_space(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_zero_fraction_int(c: str | Column) -> Column:
    """'1', '0', '1.0' to int; 'yes', 'true', '0.5' and other text to NULL."""
    c = col_(c)
    return F.when(c.rlike(ZERO_FRACTION_INT_PATTERN), F.regexp_extract(c, ZERO_FRACTION_INT_PATTERN, 1).try_cast("int"))


def parse_truncated_int(c: str | Column) -> Column:
    """'720', ' 720.9 ' to 720 (fraction cut off); other text to NULL."""
    text = strip_space(c)
    return F.when(
        text.rlike(TRUNCATED_INT_PATTERN),
        F.regexp_extract(text, TRUNCATED_INT_PATTERN, 1).try_cast("int"),
    )


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text to an instant; no offset means UTC; impossible dates and times give NULL.

    One pattern check, then Spark's strict datetime parser on the text with
    'T' as separator and an explicit offset, so the session time zone never
    applies.
    """
    c = col_(c)
    with_t = F.regexp_replace(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ", "$1T")
    zoned = F.when(with_t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), with_t).otherwise(F.concat(with_t, F.lit("Z")))
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), parsed)
