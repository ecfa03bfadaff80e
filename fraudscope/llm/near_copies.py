"""Near-copies of documents by SuperMinHash signatures.

Each shingle hits the signature's slots in an order of its own, at levels 0, 1,
2 and so on; a slot keeps its smallest level plus fraction.  All shingles of a
document go through one level at a time, and the work stops once every slot is
filled below the next level.  Bands of the signature bring candidates together,
candidates are confirmed on their full shingle sets, and linked documents are
joined into groups.

Documents with equal sets are one node.  In a bucket, nodes are first compared
with the most central one only.  Where a bucket still spans several groups, its
nodes are compared further if they share one of their rarest shingles, as any two
similar sets must; nodes of one group are never compared with each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.written import written
from fraudscope.sources.tables import read_table

SLOTS, ROWS = 100, 4
SIMILAR_PERCENT = 80
SHINGLE = 5
CACHED = 300_000
CLASS_STEP = 1.03  # sizes of one class differ by at most 3 %
BITS_PER_KEY, MOST_BITS = 64, 1 << 27  # of the filter that leaves other texts in place, 16 MB at most
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class WordHashes(dict):
    """Word to a 64-bit hash, cached up to a bound."""

    def __missing__(self, word: str) -> int:
        value = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        if len(self) >= CACHED:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, hashes: WordHashes, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text shorter than a shingle is one, an empty text has none."""
    words = WORD.findall(text.lower() if text.isascii() else text.translate(UPPER))
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
    n = min(length, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - n + 1 + i])
    return np.unique(out)


def super_minhash(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The signature of a set of shingles, one 64-bit value per slot: level above, fraction below."""
    signature = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    order = None
    rows = np.arange(len(shingles))
    for level in range(slots):
        draw = mixed(shingles + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        chosen = (level + (draw >> np.uint64(40)) % np.uint64(slots - level)).astype(np.int64)
        if order is None and level:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(shingles), 1))
            order[rows, 0], order[rows, first] = first, 0
        if order is None:
            first = slot = chosen
        else:
            slot = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[:, level]
            order[:, level] = slot
        value = (np.uint64(level) << np.uint64(56)) | (mixed(draw) >> np.uint64(8))
        np.minimum.at(signature, slot, value)
        if int(signature.max()) >> 56 <= level:
            break
    return signature


def _key():
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text")).alias("key")


def with_suspicion(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with ``__suspected``: true wherever ``__key`` is among the column ``key`` of ``keys``, and seldom elsewhere.

    A bitmap of the keys' hashes goes to all tasks, so that only suspected rows, not
    all texts, need to be moved to join them with the keys.
    """
    bits = min(MOST_BITS, 1 << max(15, (BITS_PER_KEY * keys.count()).bit_length()))

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(bits))

    part, bit = (lambda at: F.shiftright(at, 15)), (lambda at: at.bitwiseAND(F.lit(32767)))
    bitmaps = keys.groupBy(part(place("key")).alias("__part")).agg(F.bitmap_construct_agg(bit(place("key"))).alias("__bitmap"))
    at = bit(place("__key"))
    byte = F.conv(F.hex(F.substring("__bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("__part", part(place("__key"))).join(F.broadcast(bitmaps), "__part", "left")
    return marked.withColumn("__suspected", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("__part", "__bitmap")


def sketches(docs: DataFrame, length: int, slots: int = SLOTS, rows: int = ROWS) -> DataFrame:
    """Set size, identity of the set and band hashes of each document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        place = np.arange(slots // rows, dtype=np.uint64)
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, hashes, length)
                sizes.append(len(shingles))
                nodes.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                band = place + np.uint64(1)
                if len(shingles):
                    for column in super_minhash(shingles, slots).reshape(-1, rows).T:
                        band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(band.view(np.int64))
            yield pd.DataFrame({"key": batch["key"], "n_shingles": sizes, "node": nodes, "bands": bands})

    data = docs.select(F.to_json(_key()).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return data.mapInPandas(sketch, "key string, n_shingles long, node binary, bands array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[good, ["a", "b"]]

    with_sets = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    with_sets = with_sets.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    return with_sets.select("a", "b", "set_a", "set_b").mapInPandas(check, "a binary, b binary")


def rare_pairs(nodes: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``root`` that may be similar, by their rarest shingles; no similar pair is missed.

    With all sets ordered from rare to common shingles, two similar sets share one
    within their first few: the more alike their sizes, the fewer.  The smaller
    set is therefore filed under its shingles and size class, the larger one under
    its shingles and each class it may be similar to.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch[at : at + 200]
                sets = [np.frombuffer(x, np.int64) for x in part["shingles"]]
                sizes = [len(x) for x in sets]
                yield pd.DataFrame({
                    "node": np.repeat(part["node"].to_numpy(), sizes), "root": np.repeat(part["root"].to_numpy(), sizes),
                    "shingle": np.concatenate(sets),
                })

    held = written(nodes.select("node", "root", "shingles").mapInPandas(entries, "node binary, root binary, shingle long"), "open-shingles")
    count = held.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("root") != F.max("root")).alias("open")).where("n > 1")
    rarity = F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle", F.coalesce("open", F.lit(False)).alias("open"))
    ordered = held.join(count, "shingle", "left").groupBy("node", "root").agg(F.sort_array(F.collect_list(rarity)).alias("set"))

    share, size = percent / (100.0 + percent), F.col("n")
    class_of = lambda n: F.floor(F.log(n) / math.log(CLASS_STEP)).cast("int")
    smallest = lambda c: F.ceil(F.pow(F.lit(CLASS_STEP), c) - 1e-6)
    least_class = class_of(F.ceil(size * (percent / 100.0) - 1e-6))

    def first(common: Column) -> Column:
        """The first shingles, as many as leave fewer than ``common`` behind them."""
        return F.slice("set", 1, F.greatest(size - F.ceil(common - 1e-6).cast("int") + 1, F.lit(1)))

    # No set is filed under more shingles than for its smallest partners; the others are null or left out.
    ordered = ordered.withColumn("n", F.size("set")).select(
        "node", "root", "n", F.transform(first(share * (size + smallest(least_class))), lambda x: F.when(x["open"], x["shingle"])).alias("set")
    )
    ordered = written(ordered, "rare-shingles")

    def filed(classes: Column, common: Column) -> DataFrame:
        """Entries under the first shingles, as many as leave fewer than ``common`` behind them."""
        each = ordered.select("node", "root", "n", "set", F.explode(classes).alias("class"))
        return each.select("node", "root", "n", "class", F.explode(F.filter(first(common), lambda x: x.isNotNull())).alias("shingle"))

    small = filed(F.array(class_of(size)), 2 * share * size)
    large = filed(F.sequence(least_class, class_of(size)), share * (size + smallest(F.col("class"))))
    key = ["shingle", "class"]
    # In each file the group with most entries is met by the others only, never by itself.
    biggest = small.groupBy(*key, "root").agg(F.count("*").alias("m")).groupBy(*key).agg(F.max_by("root", "m").alias("most"))
    small = written(small.join(biggest, key), "small-sets")
    large = written(large.join(biggest, key), "large-sets")
    fits = (F.col("a.root") != F.col("b.root")) & (F.col("a.n") <= F.col("b.n")) & (100 * F.col("a.n") >= percent * F.col("b.n"))
    parts = [
        (small.where("root != most"), large.where("root != most")),
        (small.where("root != most"), large.where("root = most")),
        (small.where("root = most"), large.where("root != most")),
    ]
    joined = [a.alias("a").join(b.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") == F.col("b.class")) & fits) for a, b in parts]
    return reduce(DataFrame.union, [j.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")) for j in joined]).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``root``.

    Alternates two steps that hang the larger, then the smaller neighbours of each
    node on its smallest neighbour, until every group is a star.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", F.col("m").alias("v")))
        edges = written(smaller.where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def group_near_copies(docs: DataFrame, length: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents linked by shingle sets at least ``percent`` similar.

    Returns ``key`` (a document's id and text hash as JSON), ``first_key`` (that of
    the group's first document), ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept``. Texts
    without words, null ones too, are linked with nothing. Rows repeated under the
    smallest id are all kept; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType
    documents = written(sketches(docs, length), "sketches")
    nodes = documents.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    members = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(sizes, "bucket"), "buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    ranked = members.join(central, "node")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("central", "node", "n")).alias("lead"))
    fits = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    first = (
        members.join(leaders, "bucket")
        .select(F.col("lead.node").alias("a"), F.col("node").alias("b"), F.col("lead.n").alias("n_a"), F.col("n").alias("n_b"))
        .where((F.col("a") != F.col("b")) & fits).select("a", "b").distinct()
    )

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_set(t, hashes, length).tobytes() for t in batch["text"]]})

    wanted = written(nodes.select("node", "key").join(central, "node", "left_semi"), "compared")
    texts = docs.select(F.to_json(_key()).alias("__key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = with_suspicion(texts, wanted).where("__suspected").join(wanted.withColumnRenamed("key", "__key"), "__key").dropDuplicates(["__key"])
    sets = written(texts.select("node", "text").mapInPandas(sets_of, "node binary, shingles binary"), "shingle-sets")
    links = written(similar(first, sets, percent), "first-links")
    roots = components(links)
    placed = members.join(roots, "node", "left").select("bucket", "node", "n", F.coalesce("root", "node").alias("root"))
    open_buckets = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("bucket")
    rest = written(placed.join(open_buckets, "bucket").select("node", "root").distinct(), "open-nodes")
    second = written(rare_pairs(rest.join(sets, "node"), percent), "second-pairs")
    roots = components(links.union(similar(second, sets, percent)))

    doc_id = F.from_json("key", f"doc_id {kind.simpleString()}")["doc_id"]
    rows = documents.join(roots, "node", "left").select("key", doc_id.alias("doc_id"), "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "key"))["key"].alias("first_key"))
    return rows.join(smallest, "root", "left").select(
        "key", F.coalesce("first_key", "key").alias("first_key"), "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("least", "doc_id")).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame, length: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without all but the first of each group; repeated rows with words stay once."""
    rows = group_near_copies(docs, length, percent).where("n_shingles > 0")
    decided = rows.groupBy("key").agg(F.min("first_key").alias("first_key"), F.count("*").alias("n"))
    decided = written(decided.where("key != first_key or n > 1"), "copies")
    keyed = with_suspicion(docs.withColumn("__key", F.to_json(_key())), decided)
    clean, keyed = keyed.where("not __suspected"), keyed.where("__suspected")
    dropped = decided.select(F.col("key").alias("__key"))
    repeated = decided.where("key = first_key").select(F.col("key").alias("__key"))
    single = keyed.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
    others = keyed.join(dropped, "__key", "left_anti")
    return clean.select(*docs.columns).union(others.select(*docs.columns)).union(single.select(*docs.columns))


def group_near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents, on shingles of two words."""
    return group_near_copies(read_table(spark, data_dir, "documents"), length=2).drop("key", "first_key")
