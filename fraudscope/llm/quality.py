"""Quality rules: robust multivariate outliers of text statistics.

Each document gets a vector of transformed statistics.  For each language and
source, a minimum-covariance-determinant estimate is refined from medians by
concentration steps: keep the rows nearest to the centre, estimate centre and
covariance anew, repeat.  Documents far from their group's centre by the
Mahalanobis distance go.  Groups are aggregated in part before each shuffle, and
no row is sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.columns import SPACES, let, space_separated_words
from fraudscope.llm.written import written
from fraudscope.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE_SHARE = 0.75
STEPS = 2
MIN_GROUP = 200
# Squared distance beyond which a document is rejected. Text statistics have longer tails than a
# normal distribution, whose 0.9999 quantile for four statistics is 23.5.
MAX_DISTANCE = 60.0
# Variance added to each statistic: smaller spreads say nothing about quality.
FLOORS = {"z_word": 0.01, "z_symbol": 0.0025, "z_line": 0.01, "z_repeat": 0.01}
STATS = list(FLOORS)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice, by sorting window hashes."""

    def covered(ordered: Column) -> Column:
        def same(i: Column, step: int) -> Column:
            return F.coalesce(F.get(ordered, i + step)["h"] == F.get(ordered, i)["h"], F.lit(False))

        repeated = F.filter(ordered, lambda _, i: same(i, -1) | same(i, 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda r: F.sequence(r["i"], r["i"] + 2)))))

    def windows(w: Column) -> Column:
        hashed = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )
        return let(F.sort_array(hashed), covered)

    return windows(words)


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts that the rules use; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(F.translate(line, SPACES, "")) > 0)
    counts = let(
        space_separated_words(F.col("text")),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    return docs.select(
        *keep,
        counts.alias("__counts"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda k: F.size(k) - F.size(F.array_distinct(k))).cast("long").alias("n_dup_lines"),
        let(lines, F.size).cast("long").alias("__lines"),
    ).select(*keep, "__counts.*", "word_chars", "n_symbols", "n_dup_lines", "__lines")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor of the group."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        value = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            value = value - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(value / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, [s * s for s in solved])


def _with_factor(estimates: DataFrame, size: int) -> DataFrame:
    """Replace covariances ``c_i_j`` by the Cholesky factor ``l_i_j``."""
    for i in range(size):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}")
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimates = estimates.withColumn(
                f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}")
            )
    return estimates.drop(*[f"c_{i}_{j}" for i in range(size) for j in range(i + 1)])


def robust_estimates(rows: DataFrame, names: list[str], floors: list[float], steps: int = STEPS) -> DataFrame:
    """Centre and scatter of the most central rows of each ``stratum``.

    Each step's estimates are written, one row per stratum, so that the next step
    can join them without shuffling the rows while they are small.
    """
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    median = rows.groupBy("stratum").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(names)])
    spread = rows.join(written(median, "medians"), "stratum").groupBy("stratum").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(size)],
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5, 1000).alias(f"d_{i}") for i, n in enumerate(names)],
    )
    start = [
        ((F.col(f"d_{i}") * 1.4826) ** 2 + floors[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs
    ]
    estimates = written(_with_factor(spread.select("stratum", *[f"m_{i}" for i in range(size)], *start), size), "estimates")
    for _ in range(steps):
        far = rows.join(estimates, "stratum").select("stratum", *names, _distance(names).alias("d"))
        limit = far.groupBy("stratum").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        core = far.join(written(limit, "limits"), "stratum").where(F.col("d") <= F.col("limit"))
        moments = core.groupBy("stratum").agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"v_{i}_{j}") for i, j in pairs],
        )
        # The nearest three quarters of a normal sample in four dimensions have 0.6 of its variance.
        scatter = [(F.col(f"v_{i}_{j}") / 0.6 + (floors[i] if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs]
        estimates = written(_with_factor(moments.select("stratum", *[f"m_{i}" for i in range(size)], *scatter), size), "estimates")
    return estimates


def judge_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Statistics and verdict of every document, with the columns ``keep``.

    A document fails the base rules with fewer than 50 words or with over half of
    them in repeated windows. Among the others, outliers of their language and
    source are rejected; groups of fewer than 200 rows are judged with their
    language, and small languages together. Null languages and sources are groups
    like any other. Repeated rows are judged each; an empty table gives an empty
    result.
    """
    keep = keep or ["doc_id"]
    kept = [F.col(f"`{c}`").alias(f"k_{i}") for i, c in enumerate(keep)]
    stats = text_statistics(docs.select(*kept, "text", F.col("lang").alias("__lang"), F.col("source").alias("__source")),
                            [*[f"k_{i}" for i in range(len(keep))], "__lang", "__source"])
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = written(stats, "text-statistics").select(
        "*",
        failed.alias("base_failed"),
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words).alias("z_word"),
        F.log1p(F.col("n_symbols") / words).alias("z_symbol"),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("__lines"), F.lit(1))).alias("z_line"),
        F.sqrt(F.col("n_repeat_words") / words).alias("z_repeat"),
    )
    good = rows.where(~F.col("base_failed"))
    groups = good.groupBy("__lang", "__source").agg(F.count("*").alias("n"))
    by_lang = groups.groupBy("__lang").agg(F.sum("n").alias("n_lang"))
    strata = (
        groups.alias("g")
        .join(by_lang.alias("b"), F.col("g.__lang").eqNullSafe(F.col("b.__lang")))
        .select(
            F.col("g.__lang").alias("s_lang"),
            F.col("g.__source").alias("s_source"),
            F.when(F.col("n") >= MIN_GROUP, F.to_json(F.struct(F.lit(2), "g.__lang", "g.__source")))
            .when(F.col("n_lang") >= MIN_GROUP, F.to_json(F.struct(F.lit(1), "g.__lang")))
            .otherwise("all")
            .alias("stratum"),
        )
    )
    match = F.col("__lang").eqNullSafe(F.col("s_lang")) & F.col("__source").eqNullSafe(F.col("s_source"))
    placed = rows.join(written(strata, "strata"), match, "left")
    estimates = robust_estimates(placed.where(~F.col("base_failed")).select("stratum", *STATS), STATS, list(FLOORS.values()))
    verdict = ~F.col("base_failed") & (F.coalesce(_distance(STATS), F.lit(0.0)) <= MAX_DISTANCE)
    return placed.join(estimates, "stratum", "left").select(
        *[F.col(f"k_{i}").alias(c) for i, c in enumerate(keep)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(_distance(STATS), F.lit(0.0)).alias("distance"),
        verdict.alias("kept"),
    )


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
