"""Small column expressions: NaN handling, UTC calendar keys, flags and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudscope.schemas import FLAG_THRESHOLD, HIGH_THRESHOLD

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise: NaN counts as missing everywhere."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month holding a timestamp."""
    return F.trunc(utc_date(ts), "month")


def risk_flag(score: str | Column, threshold: float = FLAG_THRESHOLD) -> Column:
    """1 when the score is at least the threshold, 0 below it, NULL for a NULL score."""
    score = col_(score)
    return F.when(score.isNotNull(), (score >= F.lit(threshold)).cast("int"))


def risk_level(
    score: str | Column, low: float = FLAG_THRESHOLD, high: float = HIGH_THRESHOLD
) -> Column:
    """LOW below ``low``, MEDIUM in [low, high), HIGH from ``high``; NULL for NULL."""
    score = col_(score)
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < F.lit(low), "LOW")
        .when(score < F.lit(high), "MEDIUM")
        .otherwise("HIGH")
    )


def score_bin(score: str | Column, bins: int = 10) -> Column:
    """Equal-width bin 0..bins-1 of a score in [0, 1]; 1.0 falls in the last bin."""
    score = col_(score)
    return F.least(F.floor(score * F.lit(bins)).cast("int"), F.lit(bins - 1))


def safe_ratio(num: str | Column, den: str | Column, zero_value=None) -> Column:
    """num / den as double; ``zero_value`` (default NULL) when den is 0 or NULL."""
    num, den = col_(num), col_(den)
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if zero_value is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(zero_value)))
