"""Exact-size seeded sampling: stratified splits, exact-rate relabelling, planted fraud patterns.

Every random choice is a rank on a seeded hash of row content, so the result
depends on the seed and the rows only, never on partitioning or retries.
Ranks are exact and computed with ``exact_row_rank``, which spreads each
class over many range-partitioned tasks instead of one global window.
Only per-class counts (a handful of numbers) reach the driver, to size the
quotas.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.draws import hash_key, uniform01, uniform_choice, uniform_int
from fraudscope.operators.cumulative import exact_row_rank
from fraudscope.schemas import DEFAULT_SEED, HIGH_RISK_MCC

TEST_SHARE = Fraction(20, 100)
VALIDATION_SHARE = Fraction(15, 100)


def ceil_share(n: int, share: Fraction) -> int:
    """ceil(share * n) in exact arithmetic."""
    return -((-n * share.numerator) // share.denominator)


def proportional_quotas(counts: dict, size: int) -> dict:
    """Whole per-class shares of ``size`` in class proportion (largest remainder).

    Each share differs from its exact proportion by less than 1 and the
    shares sum to ``size``; ties in remainder go to the smaller class key.
    """
    total = sum(counts.values())
    if total == 0:
        return {k: 0 for k in counts}
    exact = {k: Fraction(size * v, total) for k, v in counts.items()}
    quotas = {k: int(x) for k, x in exact.items()}
    left = size - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), k))
    for k in by_remainder[:left]:
        quotas[k] += 1
    return quotas


def split_quotas(counts: dict, test_share: Fraction = TEST_SHARE, validation_share: Fraction = VALIDATION_SHARE):
    """Per-class test and validation sizes of the two-step split."""
    n = sum(counts.values())
    test = proportional_quotas(counts, ceil_share(n, test_share))
    rest = {k: counts[k] - test[k] for k in counts}
    validation = proportional_quotas(rest, ceil_share(sum(rest.values()), validation_share))
    return test, validation


def content_hash(df: DataFrame, seed: int, tag: str) -> F.Column:
    """Seeded hash of every column of the row."""
    return hash_key(seed, tag, *[F.col(c) for c in df.columns])


def stratified_split(
    rows: DataFrame,
    label: str = "label",
    seed: int = DEFAULT_SEED,
    test_share: Fraction = TEST_SHARE,
    validation_share: Fraction = VALIDATION_SHARE,
) -> DataFrame:
    """Adds ``split``: 'test', 'validation' or 'train', exact sizes per class.

    The draw leaves out fractional columns: the last digits of averages and
    deviations depend on the order in which rows were summed.
    """
    exact = rows.select(*[c for c, kind in rows.dtypes if kind not in ("double", "float")])
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    test, validation = split_quotas(counts, test_share, validation_share)
    keyed = rows.withColumn("_h", content_hash(exact, seed, "split"))
    ranked = exact_row_rank(keyed, [label], ["_h", *exact.columns], "_h", max(counts.values(), default=0))
    test_q = F.create_map(*[x for k, v in test.items() for x in (F.lit(k), F.lit(v))])
    both_q = F.create_map(*[x for k, v in test.items() for x in (F.lit(k), F.lit(v + validation[k]))])
    split = (
        F.when(F.col("_rank") < test_q[F.col(label)], "test")
        .when(F.col("_rank") < both_q[F.col(label)], "validation")
        .otherwise("train")
    )
    return ranked.withColumn("split", split).drop("_h", "_rank")


def class_weight(split_rows: DataFrame, label: str = "label") -> DataFrame:
    """Negatives over positives among rows not held out for test."""
    fit_rows = split_rows.where(F.col("split") != "test")
    agg = fit_rows.agg(
        F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives")
    )
    return agg.withColumn("positive_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def exact_count(n: int, rate: float) -> int:
    """floor(n * rate) with the rate read as the decimal it is written as."""
    return int((Decimal(n) * Decimal(str(rate))).to_integral_value(rounding="ROUND_FLOOR"))


def label_exact_sample(txns: DataFrame, rate: float = 0.025, seed: int = DEFAULT_SEED) -> tuple[DataFrame, int]:
    """Relabels ``is_fraud``: exactly floor(n * rate) rows drawn without replacement are 1.

    Returns the relabelled rows with ``_draw`` (0-based draw order among the
    chosen rows, NULL for the others) and the number of chosen rows.
    """
    n = txns.count()
    m = exact_count(n, rate)
    keyed = txns.withColumn("_h", content_hash(txns, seed, "label"))
    ranked = exact_row_rank(keyed, [], ["_h", *txns.columns], "_h", n)
    chosen = F.col("_rank") < m
    out = ranked.withColumns(
        {"is_fraud": chosen.cast("int"), "_draw": F.when(chosen, F.col("_rank"))}
    ).drop("_h", "_rank")
    return out, m


def inject_fraud_patterns(
    relabelled: DataFrame,
    chosen: int,
    seed: int = DEFAULT_SEED,
    high_amount=(2000.0, 15000.0),
    risky_codes=HIGH_RISK_MCC,
    night_hours=(1, 4),
) -> DataFrame:
    """Plants high amounts, risky codes and night hours on the relabelled fraud rows.

    By draw order r among the ``chosen`` rows: r < m/3 gets a high amount,
    m/3 <= r < 2m/3 a risky merchant code, the rest a night hour; r < m/2 also
    becomes international.  Draws come from seeded hashes of row content.
    """
    m = chosen
    r = F.col("_draw")
    key = [F.col(c) for c in relabelled.columns if c != "_draw"]
    amount = F.bround(F.lit(high_amount[0]) + uniform01(seed, "amount", *key) * (high_amount[1] - high_amount[0]), 2)
    return relabelled.withColumns(
        {
            "amount": F.when(r < m // 3, amount).otherwise(F.col("amount")),
            "mcc_code": F.when((r >= m // 3) & (r < 2 * m // 3), uniform_choice(seed, "mcc", list(risky_codes), *key))
            .otherwise(F.col("mcc_code")),
            "hour_of_day": F.when(r >= 2 * m // 3, uniform_int(seed, "hour", night_hours[0], night_hours[1], *key))
            .otherwise(F.col("hour_of_day")),
            "is_international": F.when(r < m // 2, F.lit(True)).otherwise(F.col("is_international")),
        }
    )
