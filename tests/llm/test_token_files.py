"""Token files: codes as short as they can be, and an exact round trip of every document."""

import heapq
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudscope.llm import token_files
from fraudscope.llm.token_files import CHECKPOINT, Codes, code_lengths, token_files_round_trip


def test_codes_are_optimal_and_bounded():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 3000):
        counts = rng.zipf(1.3, n).astype(np.int64) % 10**9
        lengths = code_lengths(counts, 40)
        heap, cost = sorted(map(int, counts[counts > 0])), 0
        while len(heap) > 1:  # the textbook construction, for the total length only
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            cost += pair
            heapq.heappush(heap, pair)
        if n > 1:
            assert int((counts * lengths).sum()) == cost
        short = code_lengths(counts, 13)
        assert short.max() <= 13 and sum(2.0 ** -short[short > 0].astype(float)) <= 1


def test_blocks_decode_from_their_checkpoints():
    rng = np.random.default_rng(2)
    for size in (1, CHECKPOINT, 10 * CHECKPOINT + 3):
        ids = (rng.zipf(1.2, size) % 5000).astype("<u4")
        codes = Codes(code_lengths(np.bincount(ids)))
        offsets, bits = codes.encode(ids)
        assert (codes.decode(offsets, bits, size) == ids).all()
        later = codes.decode(offsets[-1:], bits, size - (len(offsets) - 1) * CHECKPOINT)
        assert (later == ids[(len(offsets) - 1) * CHECKPOINT :]).all()


@pytest.mark.parametrize("block_tokens", [1 << 18, 50])
def test_files_give_back_the_tokenizers_ids(spark, tmp_path, monkeypatch, block_tokens):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block_tokens)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    # Made up for the test: white space of all kinds, the string of a special token, a very long text.
    texts = [None, "", "It's a\x1cb \xa0\xa0  test\n\n x  ", "a<|endoftext|> b", "  　½ Ⅷ é é", "long words and 12,5 % " * 20_000]
    rows = [(7 * (i % 5) - 9 if i else None, t, "clash") for i, t in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = token_files_round_trip(docs, path, str(tmp_path / "a")).orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    expected = sorted((i is not None, i or 0, *whole.encode(t or "", add_special_tokens=False).ids, 0) for i, t, _ in rows)
    found = sorted((r.doc_id is not None, r.doc_id or 0, *np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    assert found == expected
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    assert token_files_round_trip(docs.limit(0), path, str(tmp_path / "b")).count() == 0
