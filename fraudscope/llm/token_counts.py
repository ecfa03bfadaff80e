"""Token counts of texts by a two-tier lookup of pre-token lengths.

A byte-level tokenizer cuts a text into pre-tokens and encodes each by itself,
so a text's count is the sum over its pre-tokens.  The lengths of frequent
pre-tokens are broadcast once in a table of bounded size; every other pre-token
is encoded where it is met and kept in a bounded cache of the worker.  Nothing
but the counts leaves a task.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudscope.sources.tables import read_table

PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SAMPLE_ROWS = 2_000
FREQUENT = 20_000
CACHED = 200_000
TOKENIZER_FILE = "byte_bpe_50k.json"


class PieceLengths(dict):
    """Pre-token to number of tokens; misses are encoded and cached up to a bound."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) >= len(self.frequent) + CACHED:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str, special: regex.Pattern | None) -> int:
        parts = special.split(text) if special else [text]
        return len(parts) - 1 + sum(self[m.group()] for part in parts for m in PRE_TOKEN.finditer(part))


def special_pattern(tokenizer: Tokenizer) -> regex.Pattern | None:
    """Strings that the tokenizer takes as one token wherever they stand in a text."""
    names = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, names))) if names else None


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(docs: DataFrame, definition: str, sample_rows: int = SAMPLE_ROWS, size: int = FREQUENT) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens of at most ``sample_rows`` texts.

    The sample only decides which lengths are ready beforehand, not any count.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(m.group() for t in batch["text"] for m in PRE_TOKEN.finditer(t) if len(m.group()) <= 64)
            yield pd.DataFrame({"piece": list(found.keys()), "n": list(found.values())})

    sample = docs.select("text").where(F.col("text").isNotNull()).limit(sample_rows)
    counted = sample.mapInPandas(pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    top = [r["piece"] for r in counted.orderBy(F.desc("n"), "piece").limit(size).collect()]
    encoded = load_tokenizer(definition).encode_batch(top, add_special_tokens=False)
    return {piece: len(e.ids) for piece, e in zip(top, encoded)}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens.

    A null text is empty and has no tokens. Repeated rows are counted each; an
    empty table gives an empty result; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, definition)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, frequent = shared.value
        tokenizer = load_tokenizer(text)
        lengths, special = PieceLengths(tokenizer, frequent), special_pattern(tokenizer)
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": [lengths.count(t, special) for t in batch["text"]],
                }
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; tokenizer files lie in ``tokenizer_dir`` or TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
