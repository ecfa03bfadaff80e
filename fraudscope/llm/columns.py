"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when ``body`` uses it inside a lambda.

    Without the binding, Catalyst may copy the expression into the lambda and
    compute it again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def space_separated_words(text: Column) -> Column:
    """Words of a text between ASCII white space; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other letter stays as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def uniform(*parts: Column) -> Column:
    """A draw in (0, 1) fixed by the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)
