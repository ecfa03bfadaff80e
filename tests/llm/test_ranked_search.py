"""Ranked search against scoring every pair, on small made-up texts with nulls, repeats and ties."""

import math
import random
from collections import Counter

import numpy as np

from fraudscope.llm import ranked_search
from fraudscope.llm.ranked_search import best_documents, close_pairs, hierarchy, order_of, terms_of


def every_pair_scored(docs, items, best):
    """Scores by the definition, without vectors, hierarchies or bounds."""
    counted = [(i, Counter(terms_of(t or ""))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            length = 100 - 50 + (50 * c.total() * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * length))
                for t in set(terms_of(text or "")) if t in c
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


def made_up(rng, n, size):
    return [" ".join(rng.choices(["Word%d" % int(rng.paretovariate(0.7)) for _ in range(40)], k=rng.randint(1, size))) for _ in range(n)]


def test_equals_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(11)
    docs = list(enumerate([*made_up(rng, 300, 60), None, "", "...", "Ünï Ünï", " ".join(made_up(rng, 1, 50_000))]))
    docs += [(1000 + i, t) for i, t in docs[:40]]
    items = [*enumerate([*made_up(rng, 30, 25), "ünï Ünï", None, "", docs[3][1]]), (None, "word1 word2")]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = every_pair_scored(docs, items, 7)
    for terms, cells in ((50_000, 4_000_000), (200, 3_000)):
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", terms)
        monkeypatch.setattr(ranked_search, "POOL_CELLS", cells)
        rows = [tuple(r) for r in best_documents(frame, queries, best=7).collect()]
        assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert best_documents(frame.limit(0), queries).count() == 0 and best_documents(frame, queries.limit(0)).count() == 0


def test_bounds_skip_pairs_but_never_a_good_one():
    rng = np.random.default_rng(4)
    items = np.where(rng.random((50, 400)) < 0.03, rng.integers(1, 1000, (50, 400)), 0).astype(float)
    docs = np.where(rng.random((333, 400)) < 0.05, rng.integers(1, 1000, (333, 400)), 0).astype(float)
    items, docs = items[order_of(items)], docs[order_of(docs)]
    scores = items @ docs.T
    least = np.sort(scores, axis=1)[:, -5]
    alive = close_pairs(hierarchy(items), hierarchy(docs), least)
    assert alive.shape == scores.shape and alive[scores >= least[:, None]].all() and alive.mean() < 0.7
