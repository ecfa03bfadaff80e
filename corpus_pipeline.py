"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
repeats one stage at most.  Further columns of the documents pass through, whatever
their names; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import run_dir
from fraudscope.llm import leaks, near_copies, packing, quality, toxicity
from fraudscope.sources.tables import read_table


def numbered(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """The columns that the stages read, and all columns again under names that no stage adds."""
    names = [f"__column_{i}" for i in range(len(docs.columns))]
    read = [F.col(c) for c in ("doc_id", "text", "lang", "source") if c in docs.columns]
    return docs.select(*read, *[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)]), names


def named(rows: DataFrame, docs: DataFrame, names: list[str]) -> DataFrame:
    """The columns of ``docs`` from their numbered copies."""
    return rows.select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; repeated rows pass or fail alike, null and empty texts fail."""
    rows, names = numbered(docs)
    return named(quality.judge_quality(rows, names).where("kept"), docs, names)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted toxic; null and empty texts are judged as texts without a match."""
    rows, names = numbered(docs)
    scored = toxicity.score_toxicity(rows, read_table(spark, sf_dir, "labels"), names)
    return named(scored.where("predicted = 0"), docs, names)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies; documents without words are copies of nothing."""
    return near_copies.keep_one_of_each_group(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; those without words stay."""
    rows, names = numbered(docs)
    found = leaks.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), names)
    return named(found.where("n_hit = 0"), docs, names)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences; a null text is packed as an empty one."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near-copies", keep_one_copy),
    ("benchmark passages", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
