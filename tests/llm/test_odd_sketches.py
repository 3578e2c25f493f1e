"""Similar documents against a comparison of all pairs, on small made-up texts with odd rows."""

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import odd_sketches

SCHEMA = "doc_id long, text string, node long, own string, digest string"
SPACE = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts(seed=3):
    """Groups of copies edited more and more, so that many pairs lie close to the threshold on either side."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Ä", "ß", "The", "the"]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Two  words", "three words here", "a b"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 9, 40, 150]))
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(words, k=60_000)))
    texts.append(texts[-1] + " end")
    rng.shuffle(texts)
    return texts


def shingles(text):
    words = SPACE.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs(sets, percent=85):
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("part_docs", [4096, 5])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tmp_path, part_docs):
    monkeypatch.setattr(odd_sketches, "PART_DOCS", part_docs)
    monkeypatch.setattr(odd_sketches, "PART_BYTES", 8 << 20 if part_docs > 5 else 4000)
    texts = dict(enumerate(made_up_texts(), 7))
    rows = [(i, t, 1, "clash", "clash") for i, t in texts.items()]
    rows += [rows[20], (None, "one", 1, "", ""), (None, None, 1, "", "")]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = all_pairs(sets)
    assert 20 < len(set(expected.values())) < len(expected) - 20
    out = odd_sketches.similar_documents(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = out.collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, True)
        else:
            assert tuple(r)[1:] == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    most = odd_sketches.most_differing_bits(85)
    for common, passes in ((920, True), (860, True), (500, False), (0, False)):  # of 1,000 members of the union
        pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
        alone = (1000 - common) // 2
        sets = [pool[: common + alone], np.concatenate((pool[:common], pool[common + alone :]))]
        samples = np.concatenate([odd_sketches.min_hashes(s, np.array([0])) for s in sets])
        a, b = odd_sketches.odd_sketches(samples).view(np.uint64)
        differing = int(np.bitwise_count(a ^ b).sum())
        flips = -odd_sketches.SKETCH_BITS / 2 * np.log(1 - 2 * differing / odd_sketches.SKETCH_BITS)
        assert abs(1 - flips / (2 * odd_sketches.SAMPLES) - common / 1000) < 0.15
        assert (differing <= most) == passes


def test_no_documents(spark):
    assert odd_sketches.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
