"""Hierarchical packing of tokenized documents into training sequences.

Documents are routed to context-size tiers by length: whole windows are cut
from long ones, and what is left goes to the smallest tier that holds it.  Each
tier is packed into sequences of its own size; the gap behind a long piece is
filled with pieces of shorter tiers, whole where one fits, else cut.  The few
tokens left at the end of a partition are cut into powers of two, so no
sequence needs padding.  Steps group sequences of one tier with equal tokens.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.word_ids import word_ids
from fraudscope.sources.tables import read_table

TIERS = (2048, 1024, 512)
END_ID = 1
POOL_TOKENS = 2_000_000
STEP_TOKENS = 1 << 17
TOKENIZER_FILE = "word_bpe_49k.json"

# A piece: (length, document's number in the pool, start in the document).
Piece = tuple[int, int, int]


def pack_pool(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Sequences ``(size, pieces)`` filled to their size, and the pieces that fill none."""
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % tiers[0]
        full += [(tiers[0], [(tiers[0], doc, at)]) for at in range(0, whole, tiers[0])]
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort()
    left = sum(p[0] for p in rest)
    for tier, below in zip(tiers, (*tiers[1:], 0)):
        while rest and rest[-1][0] > below and left >= tier:
            gap, pieces = tier, []
            while gap:
                at = bisect_right(rest, (gap, len(lengths), 0)) - 1
                if at >= 0:
                    piece = rest.pop(at)
                else:
                    n, doc, start = rest.pop(0)
                    piece = (gap, doc, start)
                    insort(rest, (n - gap, doc, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            left -= tier
            full.append((tier, pieces))
    return full, rest


def cut_to_powers(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """Sequences whose sizes are the powers of two that the pieces' tokens add up to."""
    total, out, queue = sum(p[0] for p in pieces), [], pieces[::-1]
    while total:
        size = 1 << (total.bit_length() - 1)
        gap, taken = size, []
        while gap:
            n, doc, start = queue.pop()
            if n > gap:
                queue.append((n - gap, doc, start + gap))
                n = gap
            taken.append((n, doc, start))
            gap -= n
        out.append((size, taken))
        total -= size
    return out


def pack_documents(
    docs: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS, pool_tokens: int = POOL_TOKENS
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its ids.

    ``ids`` holds little-endian unsigned 32-bit token ids. Every document ends
    with id 1, so a null or empty text is that id alone. Repeated rows are packed
    each; an empty table gives an empty result; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_ids(shared.value), np.array([END_ID], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        used = dict.fromkeys(range(tiers[0].bit_length()), 0)
        pool: list[tuple[object, int, int, np.ndarray]] = []  # id, all tokens, start, ids

        def placed(sequences: list[tuple[int, list[Piece]]]) -> Iterator[pd.DataFrame]:
            nonlocal number
            rows = []
            for size, pieces in sequences:
                level, offset = size.bit_length() - 1, 0
                step = used[level] // STEP_TOKENS
                used[level] += size
                for n, doc, start in pieces:
                    key, total, base, ids = pool[doc]
                    rows.append((key, base + start, n, total, number, offset, size, step, ids[start : start + n].tobytes()))
                    offset += n
                number += 1
                if len(rows) >= 5_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)

        waiting = 0
        for batch in batches:
            for key, known in zip(batch["doc_id"].tolist(), words.encode_all(batch["text"])):
                ids = np.frombuffer(known + end, "<u4")
                pool.append((key, len(ids), 0, ids))
                waiting += len(ids)
                if waiting >= pool_tokens:
                    sequences, rest = pack_pool([len(p[3]) for p in pool], tiers)
                    yield from placed(sequences)
                    pool = [
                        (pool[d][0], pool[d][1], pool[d][2] + start, pool[d][3][start : start + n].copy())
                        for n, d, start in rest
                    ]
                    waiting = sum(len(p[3]) for p in pool)
        sequences, rest = pack_pool([len(p[3]) for p in pool], tiers)
        yield from placed(sequences + cut_to_powers(rest))

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", ids binary"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, schema)


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; ids are given by checksum."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of the packed documents with a checksum in place of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(docs, os.path.join(folder, TOKENIZER_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
