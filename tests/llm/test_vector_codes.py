"""Vector codes against plain Python on small made-up vectors, odd rows included."""

import hashlib
import math
import random

import pytest

from ledgerlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, vector string"


def made_up_vectors(count=420, length=8, seed=2):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(6)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        vector = [round(x + rng.gauss(0, 0.02), 2) for x in centre]
        rows.append((i * 3 + 1, vector, rng.choice([None, 1, 2]), "clash", "clash"))
    rows += rows[:30]  # repeated rows
    rows += [(5000, None, 1, "", ""), (5001, [0.0] * 7 + [None], 1, "", ""), (5002, [math.inf] * 8, 1, "", ""),
             (5003, [math.nan] + [0.0] * 7, None, "", ""), (0, [0.5] * 8, 3, "", ""), (5004, [-0.0001] * 8, 3, "", "")]
    rng.shuffle(rows)
    return rows


def plain_codes(rows, parts=4, entries=256, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], lab) for i, v, lab, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    books, codes, errors = [], [""] * len(kept), [0] * len(kept)
    for p in range(parts):
        own = [tuple(v[p * width : (p + 1) * width]) for _, v, _ in kept]
        book = own[:entries]

        def nearest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            groups = {}
            for x in own:
                groups.setdefault(nearest(x)[1], []).append(x)
            for i, members in groups.items():
                book[i] = tuple(sum(c) // len(members) for c in zip(*members))
        for k, x in enumerate(own):
            error, i = nearest(x)
            codes[k] += f"{i:02x}"
            errors[k] += error
        books += [str(c) for e in book for c in e]
    return kept, codes, errors, hashlib.sha256(",".join(books).encode()).hexdigest()


def as_floats(rows):
    """Components as single precision holds them."""
    import numpy as np

    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    return single


def test_codes_and_errors_equal_plain_python(spark, tmp_path):
    rows = as_floats(made_up_vectors())
    kept, codes, errors, digest = plain_codes(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = vector_codes.vector_codes(spark, str(tmp_path))
    assert out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    expected = sorted((i, c, e, by_label[lab], digest) for (i, _, lab), c, e in zip(kept, codes, errors))
    assert sorted(map(tuple, out.collect())) == expected


def test_fewer_vectors_than_entries_are_coded_without_error(spark):
    rows = [(i, [i / 7] * 4, None, "", "") for i in range(9)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert [b.shape for b in books] == [(9, 2), (9, 2)]
    assert {(r.id, *r.codes, r.error) for r in coded.collect()} == {(i, i, i, 0) for i in range(9)}


def test_no_vectors_and_unusable_ones(spark, tmp_path):
    none = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    none.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0
    assert vector_codes.compress_vectors(none.where("false"))[1] == []
    for bad in ([1.0, 2.0], [1e30] * 4):
        with pytest.raises(ValueError):
            vector_codes.compress_vectors(spark.createDataFrame([(1, [0.0] * 4, 1, "", ""), (2, bad, 1, "", "")], SCHEMA))
