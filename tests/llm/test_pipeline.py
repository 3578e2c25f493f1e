"""The corpus pipeline from documents to the mix, on small tables made up for the tests."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "how many grey whales pass the northern cape between march and the end of may"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"{a}{b}{c}" for a in ("ta", "lo", "mi", "re") for b in ("n", "st", "r", "v") for c in ("o", "e", "a", "is", "um")]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = {n: prose(120) for n in range(200)}
    for n in range(0, 200, 4):
        words = texts[n].split()
        words[10:100:30] = ["grumbled", "grumbling", "grumbles"]
        texts[n] = " ".join(words)
    texts |= {201: texts[1], 202: texts[5] + "\nthe same closing line", 203: texts[7] + "\nthe same closing line"}
    texts |= {204: prose(40) + " " + ITEM + " " + prose(40), 205: None, 206: ""}
    return texts


def write(spark, folder, texts, items):
    rows = [(n, t, "en", None if n % 5 == 0 else f"s{n % 3}", len(t or "")) for n, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n % 4 == 0)) for n in texts if n < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, tmp_path, texts):
    folder = write(spark, tmp_path, texts, [("q1", ITEM)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {n for n in texts if n >= 200 or n % 4}
    assert set(left["toxicity"]) == clean
    lines = left["line dedup"]
    assert set(lines) == clean and lines[201] == ""
    assert lines[202] == "the same closing line" and lines[203] == ""
    # texts that lost all their lines are copies of each other
    assert set(left["near duplicates"]) == clean - {203, 205, 206}
    assert set(left["benchmark decontamination"]) == clean - {203, 204, 205, 206}

    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(left["benchmark decontamination"])
    assert len({r.source for r in mixed}) == 4


def test_empty_tables_give_an_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, {}, [])).count() == 0
