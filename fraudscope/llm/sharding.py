"""Placement of documents on shards by a hierarchical weighted hash tree.

A topology is a list of regions, each a list of racks, each a list of
``(shard, weight)``.  A key descends from region to rack to shard; at each
level every child draws ``-ln(u) / weight`` from a hash of the key and the
child's place, and the smallest draw wins.  A child's chance is its share of
the weight, and a changed weight moves keys only into or out of that child.
A shard that joins as a region of its own takes keys only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.columns import uniform
from fraudscope.sources.tables import read_table

Topology = list[list[list[tuple[int, float]]]]

RECORD_OVERHEAD = 16
SHARDS = 40
ROWS_PER_BLOCK = 200_000


def even_topology(shards: int, racks: int = 2, per_rack: int = 4) -> Topology:
    """Equal shards 0 to ``shards - 1``, filled region by region and rack by rack."""
    all_racks = [[(s, 1.0) for s in range(i, min(i + per_rack, shards))] for i in range(0, shards, per_rack)]
    return [all_racks[i : i + racks] for i in range(0, len(all_racks), racks)]


def grown(topology: Topology, weight: float = 1.0) -> Topology:
    """The topology with one more shard, numbered next, in a region of its own."""
    last = max(s for region in topology for rack in region for s, _ in rack)
    return [*topology, [[(last + 1, weight)]]]


def planned(shards: int, founded: int = SHARDS) -> Topology:
    """The tree for a shard count: an even one up to ``founded`` shards, then grown shard by shard.

    From ``founded`` shards on, each further one takes keys only into itself.
    """
    topology = even_topology(min(shards, founded))
    for _ in range(shards - founded):
        topology = grown(topology)
    return topology


def _winner(key: list[Column], path: list[Column], weights: Column) -> Column:
    def drawn(weight: Column, child: Column) -> Column:
        draw = -F.log(uniform(*key, *path, child)) / weight
        return F.struct(F.when(weight > 0, draw).otherwise(float("inf")).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(weights, drawn))["child"]


def _literal(values) -> Column:
    if isinstance(values, list):
        return F.array(*[_literal(v) for v in values])
    return F.lit(values)


def with_shard(df: DataFrame, key: list[str], topology: Topology, name: str = "shard") -> DataFrame:
    """Add the shard of each row; equal keys, null ones too, share a shard.

    Rows keep their other columns; a column already called ``name`` is replaced.
    """
    rack_weight = [[float(sum(w for _, w in rack)) for rack in region] for region in topology]
    columns = [F.col(k) for k in key]
    region, rack = "__region", "__rack"
    out = df.withColumn(region, _winner(columns, [], _literal([sum(r) for r in rack_weight])))
    out = out.withColumn(rack, _winner(columns, [F.col(region)], _literal(rack_weight)[F.col(region)]))
    leaf_weights = _literal([[[float(w) for _, w in rk] for rk in rg] for rg in topology])[F.col(region)][F.col(rack)]
    leaf = _winner(columns, [F.col(region), F.col(rack)], leaf_weights)
    shards = _literal([[[s for s, _ in rk] for rk in rg] for rg in topology])
    return out.withColumn(name, shards[F.col(region)][F.col(rack)][leaf]).drop(region, rack)


def with_slot(df: DataFrame, key: str, blocks: int, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    A shard is cut into hash blocks; the counts of the blocks are summed up, and
    rows are numbered inside each block, so no task orders a whole shard.
    """
    block = "__block"
    placed = df.withColumn(block, F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(blocks)))
    counts = placed.groupBy(shard, block).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, block, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(shard, block).orderBy(key)
    numbered = placed.withColumn("__row", F.row_number().over(inside) - 1)
    return (
        numbered.join(starts, [shard, block])
        .withColumn(name, (F.col("__start") + F.col("__row")).cast("long"))
        .drop(block, "__start", "__row")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard, slot and next shard of each document when one shard joins.

    The shard follows from ``doc_id`` and the shard count alone. A null text
    counts as empty. Rows repeated under one id share its shard and get slots of
    their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    now = planned(shards)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    blocks = max(1, docs.count() // (shards * ROWS_PER_BLOCK) + 1)
    rows = with_slot(with_shard(rows, ["doc_id"], now), "doc_id", blocks)
    return with_shard(rows, ["doc_id"], grown(now), "grown_shard")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents on 40 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
