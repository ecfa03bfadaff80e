"""The best documents for each item of a query set, by an exact dual-tree search.

Items and documents are each grouped into a hierarchy whose nodes hold, term by
term, the greatest weight below them.  The product of an item node and a document
node bounds every score between the two; where it stays below the weakest kth
score of the node's items, the whole batch of pairs is skipped.  All remaining
pairs are scored.  Scores are integers below 2**53, so sums of doubles are exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.written import written
from fraudscope.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BEST = 50
FAN = 8
BLOCK_TERMS = 50_000
POOL_CELLS = 4_000_000
CACHED = 200_000
# One document in this many is searched first; its kth scores are lower bounds that all others start from.
FIRST_PART = 16
VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def terms_of(text: str) -> list[str]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, only A to Z lower-cased."""
    return TERM.findall(text.translate(UPPER))


class TermNumbers(dict):
    """Word as written to its term's number, or -1; cached up to a bound."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> int:
        number = self.numbers.get(word.translate(UPPER), -1)
        if len(word) <= 64 and len(self) < CACHED:
            self[word] = number
        return number


def term_vectors(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Number of terms of each document that has any, and how often it holds the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TermNumbers(shared.value)
        for batch in batches:
            ids, sizes, terms, counts = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = TERM.findall(text.as_py())
                if words:
                    found = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                    distinct, n = np.unique(found[found >= 0], return_counts=True)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    terms.append(distinct)
                    counts.append(n.astype(np.int32))
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *v])) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, VECTORS)


def order_of(weights: np.ndarray) -> np.ndarray:
    """Rows ordered by their heaviest term, within those that share their lightest one."""
    return np.lexsort((weights.argmax(axis=1), np.where(weights > 0, weights, np.inf).argmin(axis=1)))


def hierarchy(leaves: np.ndarray) -> list[np.ndarray]:
    """Levels of nodes from the root to the leaves; a node holds the maxima of ``FAN`` rows below it."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN), axis=0))
    return levels


def close_pairs(items: list[np.ndarray], docs: list[np.ndarray], least: np.ndarray) -> np.ndarray:
    """Which pairs of an item and a document may reach the item's kth score ``least``, from node bounds."""
    weakest = [least]
    while len(weakest[0]) > 1:
        weakest.insert(0, np.minimum.reduceat(weakest[0], np.arange(0, len(weakest[0]), FAN)))
    alive = np.ones((1, 1), bool)
    for depth in range(max(len(items), len(docs)) - 1):
        i, d = min(depth, len(items) - 1), min(depth, len(docs) - 1)
        if depth:
            if i == depth:
                alive = np.repeat(alive, FAN, axis=0)[: len(items[i])]
            if d == depth:
                alive = np.repeat(alive, FAN, axis=1)[:, : len(docs[d])]
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bound = items[i][rows] @ docs[d][columns].T
        alive[np.ix_(rows, columns)] &= bound >= weakest[i][rows, None]
    while alive.shape[0] < len(least):
        alive = np.repeat(alive, FAN, axis=0)[: len(least)]
    return alive if alive.shape[1] == len(docs[-1]) else np.repeat(alive, FAN, axis=1)[:, : len(docs[-1])]


def search(vectors: DataFrame, weights: np.ndarray, floor: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """The ``best`` documents of each task for each item (a row of ``weights``), none below the item's ``floor``."""
    shared = vectors.sparkSession.sparkContext.broadcast((weights.astype(np.int32), floor))
    pool_rows = max(FAN, POOL_CELLS // max(1, weights.shape[1]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, least = shared.value[0].astype(np.float64), shared.value[1].copy()
        order = order_of(weights)
        leaves = weights[order]
        item_levels, idf = hierarchy(leaves), weights.max(axis=0)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in order]
        for batch in batches:
            for at in range(0, batch.num_rows, pool_rows):
                part = batch.slice(at, pool_rows)
                ids, n = part["doc_id"].to_numpy(zero_copy_only=False), part["n"].to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(n)), part["terms"].value_lengths().to_numpy(zero_copy_only=False))
                term, tf = (part[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
                length = 100 - 50 + (50 * n * n_docs) // n_terms
                impacts = np.zeros((len(n), weights.shape[1]))
                impacts[row, term] = (1_000_000_000 * tf) // (1000 * tf + 20 * length[row])
                near = order_of(impacts * idf)
                impacts, ids = impacts[near], ids[near]
                alive = close_pairs(item_levels, hierarchy(impacts), least[order])
                for start in range(0, len(order), FAN):
                    group = slice(start, start + FAN)
                    columns = np.flatnonzero(alive[group].any(axis=0))
                    used = np.flatnonzero(leaves[group].any(axis=0))
                    scores = leaves[group][:, used] @ impacts[np.ix_(columns, used)].T
                    for item, values in zip(order[group], scores):
                        hit = np.flatnonzero(values >= least[item])
                        if len(hit):
                            score = np.concatenate([found[item][0], values[hit].astype(np.int64)])
                            doc = np.concatenate([found[item][1], ids[columns[hit]]])
                            kept = np.lexsort((doc, -score))[:best]
                            found[item] = score[kept], doc[kept]
                            if len(kept) == best:
                                least[item] = max(least[item], score[kept[-1]])
        item = np.repeat(np.arange(len(found), dtype=np.int32), [len(s) for s, _ in found])
        score, doc = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])

    return vectors.mapInArrow(rank, "item int, doc_id long, score long")


def rank_block(docs: DataFrame, items: list[set[str]], best: int) -> DataFrame | None:
    """The best documents of a bounded block of items, given by their terms: ``item``, ``rank``, ``doc_id``, ``score``."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    vectors = written(term_vectors(docs, numbers), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs or not numbers:
        return None
    holding = {r["term"]: r["n"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    idf = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))]
    weights = np.zeros((len(items), len(numbers)))
    for row, terms in enumerate(items):
        columns = [numbers[t] for t in terms]
        weights[row, columns] = [idf[c] for c in columns]

    def best_of(part: DataFrame, floor: np.ndarray) -> DataFrame:
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = search(part, weights, floor, n_docs, n_terms, best)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    floor = np.ones(len(items), np.int64)
    first = best_of(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0), floor)
    for r in first.where(F.col("rank") == best).collect():
        floor[r["item"]] = max(1, r["score"])
    return best_of(vectors, floor)


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents with a score above 0 for each ``item_id`` of ``queries``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    rank by document id. Queries are taken in blocks of about ``BLOCK_TERMS``
    terms, each searched against all documents. Texts that repeat an item's id
    are one item. Null and empty texts have no terms and are never found; repeated
    documents rank each; other columns are ignored; empty tables give an empty result.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    size = F.coalesce(F.sum(F.char_length("text")), F.lit(0)) / 6
    blocks = max(1, math.ceil(queries.agg(size).first()[0] / BLOCK_TERMS))
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    results = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        terms: dict[object, set[str]] = {}
        for r in rows:
            terms.setdefault(r["item_id"], set()).update(terms_of(r["text"] or ""))
        ranked = rank_block(docs, list(terms.values()), best) if terms else None
        if ranked is not None:
            names = spark.createDataFrame(list(enumerate(terms)), f"item int, item_id {kind}")
            results.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)


def best_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
