"""Ranked search and hard-negative mining against brute force, on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import hard_negatives, ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, (text or "").translate({c: c + 32 for c in range(65, 91)}))


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("the of and a é Ünder x1 lamp kite".split()) if draw.random() < 0.6 else f"w{draw.randint(0, 80)}" for _ in range(n))


def ranked(docs, items, k):
    known = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    n_docs, length = len(known), sum(sum(c.values()) for _, c in known)
    held = Counter(t for _, c in known for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for doc_id, counts in known:
            m = 75 + 25 * sum(counts.values()) * n_docs // length
            score = 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return Counter(rows)


def test_best_documents_match_scoring_every_document(spark):
    texts = [prose(i, 3 + i % 50) for i in range(300)] + [prose(7, 10)] * 40 + ["", None, "...", prose(900, 20_000), "THE Lamp"]
    docs = [(i, t, i, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], 3, "x", 1), (None, texts[7], None, None, None)]
    items = [(1, prose(7, 10)), (1, prose(7, 10)), (2, "lamp LAMP kite"), (3, None), (4, "absent"), (5, ""), (6, prose(5, 80)), (6, "w3 é")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score long, item_id string, number int").repartition(3)
    found = ranked_search.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranked(docs, items, 7)


def test_small_item_blocks_give_the_same_ranking(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(90)], "doc_id long, text string")
    items = spark.createDataFrame([(i, prose(i + 50, 12)) for i in range(6)], "item_id long, text string")
    whole = Counter(map(tuple, ranked_search.ranked_documents(docs, items).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 20)
    assert Counter(map(tuple, ranked_search.ranked_documents(docs, items).collect())) == whole


def test_branches_are_left_without_losing_a_document():
    draw = np.random.default_rng(3)
    lists = [np.unique(draw.zipf(1.4, draw.integers(1, 30)) % 200) for _ in range(2000)]
    counts = [draw.integers(1, 5, len(x)) for x in lists]
    docs = ranked_search.Vectors(
        np.arange(2000), draw.integers(75, 200, 2000), np.cumsum([len(x) for x in lists]), np.concatenate(lists), np.concatenate(counts)
    )
    tree = ranked_search.DocumentTree(docs, np.arange(200))
    leaves = sorted(r for r, children in zip(tree.ranges, tree.children) if not children)
    assert [a for a, _ in leaves] == [0, *(b for _, b in leaves[:-1])] and leaves[-1][1] == 2000 and len(leaves) > 20
    terms, weights = np.array([3, 17, 40, 90, 199]), np.array([5, 900, 4000, 7000, 9000])
    best = ranked_search.Best(1, 10)
    tree.search(0, terms, weights, best)
    every = []
    for i, (known, n) in enumerate(zip(lists, counts)):
        held = dict(zip(known.tolist(), n.tolist()))
        parts = (w * (10**9 * held[t] // (1000 * held[t] + 12 * int(docs.penalties[i]))) for t, w in zip(terms.tolist(), weights.tolist()) if t in held)
        every.append((-sum(parts), i))
    assert [(-s, i) for s, i in zip(best.scores[0].tolist(), best.ids[0].tolist())] == sorted(every)[:10]


def mined(rows, anchors, limits=hard_negatives.Limits()):
    known = {}
    for vec_id, label, vector in rows:
        if vec_id is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        known[vec_id] = min(known.get(vec_id, (math.inf, [])), (label, [math.floor(x * 256) for x in vector]))
    out = []
    for anchor in filter(anchors, known):
        label, point = known[anchor]
        scored = sorted((-sum(a * b for a, b in zip(point, other)), i, own) for i, (own, other) in known.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][: limits.positives]:
            window = [s for s in scored if s[2] != label and -limits.least * positive <= -100 * s[0] <= -limits.most * positive]
            out += [(anchor, positive_id, n, i, -positive, -s) for n, (s, i, _) in enumerate(window[: limits.negatives], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(4)
    rows = [(i, draw.randint(0, 3), [draw.gauss(0.2, 0.4) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, i % 2, [0.5, 0.0, 0.25, 0.0, 0.0, 0.0]) for i in range(60)]  # many ties
    rows += [(2000, 1, [0.0] * 6), (2001, 2, [0.0] * 6), (2010, 1, [1e9 + 1 / 3] * 6), (2011, 2, [1e3, 1.0, 2.0, 3.0, 4.0, 5.0])]
    rows += [(3000, None, [1.0] * 6), (3010, 1, None), (3020, 1, [float("nan")] + [1.0] * 5), (3030, 1, [None] + [1.0] * 5)]
    rows += [(3040, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), rows[0], (10, 9, [9.0] * 6), (3050, 2, [0.5, 0.5])]
    return rows


def test_hard_negatives_match_sorting_all_pairs(spark, vectors, monkeypatch):
    table = spark.createDataFrame([(*r, 1, 2.0) for r in vectors], "vec_id long, label int, embedding array<double>, anchor int, score double")
    wanted = mined(vectors, lambda i: i % 10 == 0)
    assert len(wanted) > 200
    for size in (4096, 7):
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", size)
        found = hard_negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
        assert Counter(map(tuple, found.collect())) == wanted


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(none, F.lit(True)).isEmpty()
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.ranked_documents(docs, items.limit(0)).isEmpty()
