"""Benchmark items that share their wording, on texts made up for the tests."""

import numpy as np
import pyarrow as pa

from ledgerlens.llm import decontamination
from ledgerlens.llm.decontamination import Item, ItemIndex

STEM = "which of the following statements about the given passage is most likely true"


def test_items_with_one_opening_are_all_named(spark, monkeypatch):
    items = [(f"q{n:03}", f"{STEM} answer{n} ends here") for n in range(300)] + [("q000", f"{STEM} answer0 ends here"), (None, STEM)]
    texts = [f"x {STEM} y", f"{STEM} answer7 ends", None, "", "nothing of it", f"x {STEM} y"]
    docs = spark.createDataFrame([(None if i == 5 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    everyone = [f"q{n:03}" for n in range(300)]
    expected = [([(1, 14)], everyone), ([(0, 15)], everyone), ([], []), ([], []), ([], []), ([(1, 14)], everyone)]
    for part_words in (decontamination.PART_WORDS, 1500):  # the second searches the benchmark in parts
        monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
        monkeypatch.setattr(decontamination, "AT_ONCE", 500)
        rows = decontamination.mark_contaminated(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
        found = sorted((5 if r.doc_id is None else r.doc_id, [tuple(s) for s in r.hit_spans], r.hit_items) for r in rows)
        assert [f[1:] for f in found] == expected


def test_a_shared_window_is_kept_and_found_once():
    words = lambda text: decontamination._words(pa.array([text]))
    index = ItemIndex([Item(f"q{n}", 10, words(f"{STEM} answer{n}").hash) for n in range(4000)], 5)
    assert len(index.start) == 4 + 4000
    shingles = index.all_shingles()
    index.choose_rarest({n: (h, np.ones(len(h), np.int64)) for n, h in shingles.items()})
    start, number = index.matches(words(STEM))
    assert sorted(start.tolist()) == [0, 1, 2, 3]
    (a, b, names), = index.items_of(np.zeros(4, np.int64), number, 1)
    assert (a, b) == (0, 1) and sorted(names[0].as_py()) == sorted(f"q{n}" for n in range(4000))
