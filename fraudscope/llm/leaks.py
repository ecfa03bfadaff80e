"""Benchmark passages in training documents, found through a positional inverted index.

Each window of an item is looked up by its two rarest words.  Their postings in
the corpus, moved back by the words' places in the item, meet on one offset
wherever the window may occur; the meeting points are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.columns import ascii_lower, let
from fraudscope.llm.written import written
from fraudscope.sources.tables import read_table

WINDOW = 10
FILTER_SLOTS = 1 << 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits, with every character beyond ASCII a letter; null has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _document_key() -> Column:
    # Rows may repeat an id with another text. Inside a struct, nulls equal each other.
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text")).alias("key")


def search_terms(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The two rarest words of each item window: ``item_id``, ``at`` (place in the item), ``term``."""
    terms = items.select("item_id", F.posexplode("item_words").alias("at", "term"))
    frequency = docs.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    counted = terms.join(frequency.join(terms.select("term").distinct(), "term", "left_semi"), "term", "left")
    ahead = Window.partitionBy("item_id").orderBy("at").rowsBetween(0, window - 1)
    last = F.max("at").over(Window.partitionBy("item_id"))
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).over(ahead))
    windows = counted.select("item_id", "at", last.alias("last"), ranked.alias("ranked"))
    starts = windows.where(F.col("at") <= F.greatest(F.col("last") - (window - 1), F.lit(0)))
    return starts.select("item_id", F.explode(F.slice("ranked", 1, 2)).alias("t")).select("item_id", "t.at", "t.term").distinct()


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of the terms in the documents, moved back by the term's place in the item (``shift``)."""
    tokens = docs.select(_document_key(), F.posexplode(words_of(F.col("text"))).alias("pos", "term"))
    return tokens.join(terms, "term").select("key", "item_id", "at", "pos", (F.col("pos") - F.col("at")).alias("shift"))


def prepared_items(benchmark: DataFrame) -> DataFrame:
    """One row per item text that has words."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("item_words"))
    return items.where(F.size("item_words") > 0).distinct().withColumn("item_id", F.struct("item", F.xxhash64("item_words").alias("text")))


def near_matches(docs: DataFrame, benchmark: DataFrame, slop: int = 3, window: int = WINDOW) -> DataFrame:
    """Documents where two rare words of an item stand in order, at most ``slop`` words off their distance in the item."""
    items = prepared_items(benchmark)
    found = postings(docs, written(search_terms(docs, items, window), "search-terms"))
    order = Window.partitionBy("key", "item_id").orderBy("pos", "at")
    steps = found.select("*", F.lag("at").over(order).alias("at0"), F.lag("shift").over(order).alias("shift0"))
    near = steps.where((F.col("at") > F.col("at0")) & (F.abs(F.col("shift") - F.col("shift0")) <= slop))
    return near.select("key.doc_id", F.col("item_id.item").alias("item_id")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in an occurrence of an item window, with the columns ``keep``.

    Adds ``n_words``, ``n_hit`` and ``items``, the sorted ids of the items found.
    An item shorter than a window is one window; one without words is none. Null
    texts have no words. Repeated rows get equal results; an empty table gives an
    empty result, an empty benchmark no hits.
    """
    keep = keep or ["doc_id"]
    items = written(prepared_items(benchmark), "benchmark-items")
    terms = written(search_terms(docs, items, window), "search-terms")
    length = F.least(F.size("item_words"), F.lit(window))
    meeting = postings(docs, terms).groupBy("key", "item_id", "shift").agg(F.min("at").alias("a"), F.max("at").alias("b"))
    whole = items.select("item_id", (F.size("item_words") == 1).alias("single"))
    meeting = written(meeting.join(whole, "item_id").where("a < b or single").select("key", "item_id", "shift"), "meeting-points")
    places = meeting.join(items, "item_id").groupBy("key").agg(
        F.collect_list(F.struct("item", "shift", "item_words", length.alias("length"))).alias("places")
    )
    # A filter of fixed size tells which texts may hold a meeting point; all others stay where they are.
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_SLOTS)).alias("slot")
    suspected = F.broadcast(written(meeting.select(slot).distinct(), "suspected"))

    def occurrences(words: Column) -> Column:
        def at_place(p: Column) -> Column:
            starts = F.sequence(F.lit(0), F.size(p["item_words"]) - p["length"])
            same = F.filter(
                starts,
                lambda s: (p["shift"] + s >= 0)
                & (F.slice(words, F.greatest(p["shift"] + s + 1, F.lit(1)), p["length"]) == F.slice(p["item_words"], s + 1, p["length"])),
            )
            return F.transform(same, lambda s: F.struct(p["item"].alias("item"), (p["shift"] + s).alias("start"), p["length"].alias("length")))

        return F.struct(F.size(words).alias("n_words"), F.flatten(F.transform(F.col("places"), at_place)).alias("found"))

    names = [f"k_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(keep, names)], "text", _document_key()).withColumn("slot", slot)
    matched = rows.join(suspected, "slot", "left_semi").join(places, "key", "left").select(
        *names, let(words_of(F.col("text")), occurrences).alias("m")
    )
    hit = F.array_distinct(F.flatten(F.transform("m.found", lambda o: F.sequence(o["start"], o["start"] + o["length"] - 1))))
    none = F.array().cast("array<string>")
    found = matched.select(
        *names,
        F.col("m.n_words").cast("long").alias("n_words"),
        F.size(F.coalesce(hit, F.array().cast("array<int>"))).cast("long").alias("n_hit"),
        F.coalesce(F.sort_array(F.array_distinct(F.transform("m.found", lambda o: o["item"]))), none).alias("items"),
    )
    clean = rows.join(suspected, "slot", "left_anti").select(
        *names, F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("items")
    )
    return clean.unionByName(found).select(*[F.col(k).alias(c) for c, k in zip(keep, names)], "n_words", "n_hit", "items")


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents; the items found are given by number and checksum."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
