"""Token ids in compressed files: canonical, length-limited Huffman codes in independent blocks.

Codes come from the ids' counts over the whole corpus.  A file starts with the
code lengths, from which both sides build the same codes.  Each block holds whole
documents in ascending order of their ids, and the bit offset of every 256th
token.  A block is decoded from all of these offsets at once, by looking up the
next bits in a table.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.config import run_dir
from fraudscope.llm.word_ids import word_ids
from fraudscope.llm.written import written
from fraudscope.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
LONGEST_CODE = 20
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 18
TASK_TOKENS = 1 << 24
MAGIC = b"TOKENS1\n"
HEAD = "<8sI"
BLOCK_HEAD = "<IQQ"
NO_DOC_ID = -(1 << 63)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each id, at most ``longest``, by merging packages; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    coins = merged = counts[order].astype(np.int64)
    levels = [np.zeros(len(coins), bool)]
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, packages])
        place = np.argsort(both, kind="stable")
        merged = both[place]
        levels.append(place >= len(coins))
    taken, depth = 2 * len(coins) - 2, np.zeros(len(coins), np.uint8)
    for is_package in reversed(levels):
        packages = np.count_nonzero(is_package[:taken])
        depth[: taken - packages] += 1
        taken = 2 * packages
    lengths[order] = depth
    return lengths


class Codes:
    """Canonical codes of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = np.int64(1) << (self.longest - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (self.longest - self.lengths[order])
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[: spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offset of every ``CHECKPOINT``-th id, and the codes one after another."""
        n = self.lengths[ids]
        ends = np.cumsum(n)
        at, code = ends - n, self.codes[ids]
        word, left = at >> 6, 64 - (at & 63) - n
        bits = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        inside = np.where(left >= 0, code << np.maximum(left, 0).astype(np.uint64), code >> np.maximum(-left, 0).astype(np.uint64))
        bits[word[starts]] = np.bitwise_or.reduceat(inside, starts)
        over = np.flatnonzero(left < 0)
        bits[word[over] + 1] |= code[over] << (64 + left[over]).astype(np.uint64)
        return at[::CHECKPOINT].astype("<u8"), bits.astype(">u8").tobytes()

    def decode(self, offsets: np.ndarray, bits: bytes, total: int) -> np.ndarray:
        """The ``total`` ids behind the offsets."""
        windows = np.ndarray(len(bits) - 3, ">u4", bits, strides=(1,))
        at, out = offsets.astype(np.int64), np.empty((len(offsets), CHECKPOINT), "<u4")
        for i in range(min(CHECKPOINT, total)):
            window = windows[np.minimum(at >> 3, len(windows) - 1)].astype(np.uint32)
            out[:, i] = self.table[(window << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)]
            at += self.lengths[out[:, i]]
        return out.reshape(-1)[:total]


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Ids of every document with the end id, as little-endian unsigned integers.

    They have 16 bits, or 32 where ``wide``; the narrow form halves what is shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_ids(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [np.frombuffer(known + end, "<u4") for known in words.encode_all(batch["text"])]
            wide = [bool(i.max() >> 16) for i in ids]
            packed = [i.tobytes() if w else i.astype("<u2").tobytes() for i, w in zip(ids, wide)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "wide": wide, "ids": packed})

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)).alias("doc_id")
    return docs.select(doc_id, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encode, "doc_id long, wide boolean, ids binary")


def _unpacked(wide: bool, ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2")


def id_counts(ids: DataFrame) -> np.ndarray:
    """How often each id occurs; tasks send one row per distinct id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch[at : at + 256]
                found = np.bincount(np.concatenate(list(map(_unpacked, rows["wide"], rows["ids"]))))
                longer, shorter = (found, total) if len(found) > len(total) else (total, found)
                longer[: len(shorter)] += shorter
                total = longer
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    rows = ids.select("wide", "ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(ids: DataFrame, folder: str) -> DataFrame:
    """Write the documents in ascending order of ``doc_id``, one file per task; returns the index of blocks.

    The index has each block's ``path``, place in the file (``at``, ``size``),
    number of ``tokens`` and ``start``, the tokens of all blocks before it.
    """
    shared = ids.sparkSession.sparkContext.broadcast(code_lengths(id_counts(ids)))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        # Each attempt writes a file of its own; only those of finished tasks get into the index.
        part = TaskContext.get().partitionId()
        path = f"{base}/ids-{part:06d}-{uuid.uuid4().hex}.tokens"
        codes, known = Codes(shared.value), zlib.compress(shared.value.tobytes())
        rows, docs, waiting = [], [], 0
        with store.open_output_stream(path, compression=None) as out:
            at = out.write(struct.pack(HEAD, MAGIC, len(known)) + known)

            def block() -> None:
                nonlocal at, docs, waiting
                offsets, bits = codes.encode(np.concatenate([d for _, d in docs]))
                names, sizes = np.array([i for i, _ in docs], "<i8"), np.array([len(d) for _, d in docs], "<u8")
                size = out.write(b"".join([
                    struct.pack(BLOCK_HEAD, len(docs), waiting, len(bits)), names.tobytes(), sizes.tobytes(), offsets.tobytes(), bits
                ]))
                rows.append((part, path, at, size, waiting))
                at, docs, waiting = at + size, [], 0

            for batch in batches:
                for doc_id, wide, packed in zip(batch["doc_id"], batch["wide"], batch["ids"]):
                    docs.append((doc_id, _unpacked(wide, packed)))
                    waiting += len(docs[-1][1])
                    if waiting >= BLOCK_TOKENS:
                        block()
            if docs:
                block()
        yield pd.DataFrame(rows, columns=["part", "path", "at", "size", "tokens"])

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = written(ordered.mapInPandas(write, "part long, path string, at long, size long, tokens long"), "token-index")
    # One row per file, then one per block of a file: both windows are small.
    files = index.groupBy("part").agg(F.sum("tokens").alias("of_file"))
    before = F.sum("of_file").over(Window.orderBy("part")) - F.col("of_file")
    in_file = F.sum("tokens").over(Window.partitionBy("part").orderBy("at")) - F.col("tokens")
    starts = files.select("part", before.alias("before"))
    return index.withColumn("in_file", in_file).join(starts, "part").select(
        "path", "at", "size", "tokens", (F.col("before") + F.col("in_file")).alias("start")
    )


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Documents of the indexed blocks: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    tasks = max(1, -(-(index.agg(F.sum("tokens")).first()[0] or 0) // TASK_TOKENS))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        lengths, codes = b"", None
        for batch in batches:
            for r in batch.itertuples(index=False):
                with store.open_input_file(r.path) as file:
                    _, size = struct.unpack(HEAD, file.read(struct.calcsize(HEAD)))
                    found = file.read(size)
                    if found != lengths:
                        lengths, codes = found, Codes(np.frombuffer(zlib.decompress(found), np.uint8))
                    file.seek(r.at)
                    raw = file.read(r.size)
                n, total, n_bits = struct.unpack_from(BLOCK_HEAD, raw)
                at = struct.calcsize(BLOCK_HEAD)
                names = np.frombuffer(raw, "<i8", n, at)
                sizes = np.frombuffer(raw, "<u8", n, at + 8 * n).astype(np.int64)
                offsets = np.frombuffer(raw, "<u8", -(-total // CHECKPOINT), at + 16 * n)
                ids = codes.decode(offsets, raw[-n_bits:], total)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "doc_id": names, "start": r.start + ends - sizes,
                    "ids": [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)],
                })

    # The number of tasks follows from the tokens, as the rows themselves are small.
    spread = index.repartition(int(tasks), "path", "at")
    documents = spread.mapInPandas(read, "doc_id long, start long, ids binary")
    return documents.withColumn("doc_id", F.when(F.col("doc_id") != NO_DOC_ID, F.col("doc_id")))


def token_files_round_trip(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Tokenize all documents, write the token files and read them back.

    Null and empty texts are the end id alone. Repeated rows are kept each;
    documents without an id come first; other columns are ignored; an empty table
    gives an empty result. A very long text is a block of its own.
    """
    return read_token_files(write_token_files(written(token_ids(docs, tokenizer_path), "token-ids"), folder), folder)


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, read back; ids are given by number and checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = token_files_round_trip(read_table(spark, data_dir, "documents"), path, run_dir(spark, "token-files"))
    return rows.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
