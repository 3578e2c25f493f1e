"""Ranked search against plain Python over all documents, on small made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(docs, items, top):
    counts = {i: Counter(terms(t)) for i, t in docs}
    used, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, count in counts.items():
            m = 100 - 50 + (50 * count.total() * used) // total
            score = sum(math.floor(1000 * math.log((2 * used + 2) / (2 * holding[t] + 1))) * (1000000000 * count[t] // (1000 * count[t] + 20 * m))
                        for t in set(terms(text)) if t in count)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def made_up_corpus(count=600, seed=6):
    rng = random.Random(seed)
    words = [f"t{i}" for i in range(300)] + ["Éa", "ß", "THE", "the", "x-y", "a_b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " ?! \n", "the", "The THE the"]
    texts += [" ".join(rng.choices(words, weights, k=rng.choice([3, 20, 80]))) for _ in range(count)]
    texts += texts[20:60]  # copies score alike and rank by id
    texts.append(" ".join(rng.choices(words, k=50_000)))
    docs = list(enumerate(texts, 11))
    rng.shuffle(docs)
    items = [(n, " ".join(rng.choices(words, k=rng.choice([1, 6, 40])))) for n in range(25)]
    return docs, [*items, (90, None), (91, ""), (92, "unheardof"), (93, "the")]


@pytest.mark.parametrize("block_queries, tree_entries", [(2048, 1 << 20), (11, 2000)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, tmp_path, block_queries, tree_entries):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block_queries)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", tree_entries)
    docs, items = made_up_corpus()
    rows = [(i, t, "clash", 1, "clash") for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, item_id string, score int, terms string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*items, items[3]], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = lexical_search.benchmark_lookalikes(spark, str(tmp_path))
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, out.collect())) == plain_ranking(docs, items, 50)


def test_bounds_let_a_search_skip_documents(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(3)
    topic = np.repeat(np.arange(20), 100)  # documents of 20 topics with 10 terms each
    term = (topic[:, None] * 10 + np.arange(10)).ravel()
    docs = lexical_search.Sparse(np.arange(2000), np.arange(0, 20001, 10), term, rng.integers(900, 1000, 20000))
    tree = lexical_search.BallTree(docs, 200, np.arange(10), np.array([0]))
    visited = []
    monkeypatch.setattr(lexical_search.Sparse, "dot", lambda self, w, dot=lexical_search.Sparse.dot: visited.append(len(self.id)) or dot(self, w))
    wanted = np.zeros(200, np.int64)
    wanted[:10] = 1
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    scores, ids = tree.search(0, wanted, none, 50)
    exact = docs.score.reshape(-1, 10)[:100].sum(axis=1)
    assert list(zip(-scores, ids)) == sorted(zip(-exact, range(100)))[:50]
    assert sum(visited) <= 300


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one three"), (2, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one"), (7, "two")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, items).collect()] == [(None, 1, 1)]
    assert lexical_search.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0
