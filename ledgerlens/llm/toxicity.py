"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only whether a whole document is toxic. Words that stand in many
different contexts of toxic documents and hardly ever in clean ones are taken as
the toxic tokens to learn from. The field learns from whole words and their
beginnings, so it also tags new forms of a known word, and from its
neighbours through the transitions. Forward-backward marginals give the tagged
spans and, summed up, the score of a document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import Words, byte_values, lower_ascii, mix, pieces, split_words, text_buffer, windows
from ledgerlens.workspace import cut_lineage

#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1000, 1500
#: Bytes of text that the model is fitted on at most; a text with over a sixteenth of them takes no part.
SAMPLE_BYTES = 64 << 20
#: Chains without a toxic word that the field is fitted on at most.
SAMPLE_CHAINS = 5_000
WEIGHTS = 1 << 22
BEGINNINGS = (3, 4, 5, 6)
CHAIN = 64
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Model(NamedTuple):
    """Weight of each hashed feature for the toxic tag, transition scores, and the document score's coefficients."""

    weights: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


class Tokens(NamedTuple):
    words: Words
    features: np.ndarray
    data: np.ndarray


def read_tokens(column: pa.Array) -> Tokens:
    """Words of the texts with their hashed features: the word and its beginnings."""
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    words = split_words(data, offsets, _WORD_BYTES)
    features = np.empty((len(words.hash), 1 + len(BEGINNINGS)), np.int32)
    features[:, 0] = words.hash % np.uint64(WEIGHTS)
    values = byte_values()
    for column_number, size in enumerate(BEGINNINGS, 1):
        long_enough = words.end - words.start >= size
        start = words.start[long_enough]
        hashes = np.zeros(len(start), np.uint64)
        for place in range(size):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values[data[start + place]]
        features[~long_enough, column_number] = features[~long_enough, 0]
        features[long_enough, column_number] = mix(hashes + np.uint64(size)) % np.uint64(WEIGHTS)
    return Tokens(words, features, data)


def _chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each word in a table of chains; none crosses a text or holds over ``CHAIN`` words."""
    first = np.concatenate(([True], text[1:] != text[:-1])) if len(text) else np.empty(0, bool)
    place = np.arange(len(text)) - np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
    return np.cumsum(place % CHAIN == 0) - 1, place % CHAIN


def _carried(own: np.ndarray, active: np.ndarray, rank: np.ndarray, text: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the chains before and after each chain of the same text tell it, as odds of the toxic tag.

    A chain changes the odds that enter it by a 2 x 2 matrix. The matrices of a
    text are multiplied up in strides that double.
    """
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    left = np.repeat(np.diff(np.append(first, len(text))), np.diff(np.append(first, len(text)))) - 1 - place
    (a, b), (c, d) = step
    begins = np.empty(len(text), bool)
    begins[rank] = place == 0
    w, x = np.where(begins, 1, a), np.where(begins, 1, b) * own[0]
    y, z = np.where(begins, 1, c), np.where(begins, 1, d) * own[0]
    for t in range(1, len(own)):
        n = active[t]
        for p, q in ((w, x), (y, z)):
            p[:n], q[:n] = p[:n] * a + q[:n] * c, (p[:n] * b + q[:n] * d) * own[t, :n]
        if t % 8 == 0:
            total = w + x + y + z
            for part in (w, x, y, z):
                part /= total
    unit = lambda m: m / m.sum((1, 2), keepdims=True)
    before = unit(np.stack([w, x, y, z], 1)[rank].reshape(-1, 2, 2))
    after, reach = before.copy(), 1
    while reach <= place.max():
        use = np.flatnonzero(place >= reach)
        before[use] = unit(before[use - reach] @ before[use])
        use = np.flatnonzero(left >= reach)
        after[use] = unit(after[use] @ after[use + reach])
        reach *= 2
    enter, leave = np.zeros(len(text)), np.ones(len(text))
    later, earlier = np.flatnonzero(place), np.flatnonzero(left)
    enter[later] = before[later - 1, 0, 1] / before[later - 1, 0, 0]
    rest = after[earlier + 1].sum(2)
    leave[earlier] = rest[:, 1] / rest[:, 0]
    return enter, leave


def _messages(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odds of the toxic tag for each word: by its own features, by all up to it, and by all after it."""
    row, column = _chains(text)
    length = np.bincount(row)
    rank = np.empty(len(length), np.int64)
    rank[np.argsort(-length, kind="stable")] = np.arange(len(length))  # so the chains that go on come first
    at, size = rank[row], int(length.max())
    active = len(length) - np.searchsorted(np.sort(length), np.arange(size), "right")
    odds = np.exp(np.clip(scores, -30, 30))
    own = np.ones((size, len(length)))
    own[column, at] = odds
    step = np.exp(transitions)
    (a, b), (c, d) = step
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[0] = own[0]
    of = text[column == 0]
    if (of[1:] == of[:-1]).any():
        enter, leave = _carried(own, active, rank, of, step)
        goes_on = np.concatenate(([False], of[1:] == of[:-1]))
        forward[0, rank[goes_on]] *= ((b + d * enter) / (a + c * enter))[goes_on]
        backward[length - 1, rank] = leave
    for t in range(1, size):
        n = active[t]
        forward[t, :n] = own[t, :n] * (b + d * forward[t - 1, :n]) / (a + c * forward[t - 1, :n])
    for t in range(size - 2, -1, -1):
        n = active[t + 1]
        next_word = own[t + 1, :n] * backward[t + 1, :n]
        backward[t, :n] = (c + d * next_word) / (a + b * next_word)
    return odds, forward[column, at], backward[column, at]


def marginals(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Chance of the toxic tag for each word, given all words of its text."""
    if len(text) == 0:
        return np.empty(0)
    _, forward, backward = _messages(scores, text, transitions)
    return 1 - 1 / (1 + forward * backward)


def _expected(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic tag for each word, and the expected number of each transition."""
    if len(text) == 0:
        return np.empty(0), np.zeros((2, 2))
    odds, forward, backward = _messages(scores, text, transitions)
    follows = text[1:] == text[:-1]
    before, rest = forward[:-1][follows], (odds * backward)[1:][follows]
    pairs = np.exp(transitions)[..., None] * np.stack([np.stack([np.ones_like(rest), rest]), np.stack([before, before * rest])])
    return 1 - 1 / (1 + forward * backward), (pairs / pairs.sum((0, 1))).sum(2)


def _token_labels(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that is typical of them."""
    words, marked = tokens.words, np.zeros(len(tokens.words.hash), bool)
    bad = toxic[words.text]
    least = 4 + int(toxic.sum()) // 200
    # near copies of a document repeat its words between the same neighbours and share
    # their smallest pair of words, so a word counts by how many different ones it meets
    pairs = mix(words.hash * np.uint64(3) + np.roll(words.hash, -1))
    smallest = np.full(len(toxic), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(smallest, words.text, pairs)
    contexts = np.roll(words.hash, 1), np.roll(words.hash, -1), smallest[words.text]
    for feature in tokens.features.T:
        used, feature = np.unique(feature, return_inverse=True)
        frequent = np.flatnonzero((np.bincount(feature[bad], minlength=len(used)) >= least)[feature])
        counts = []
        for context in contexts:
            _, one_each = np.unique(mix(context[frequent] + feature[frequent].astype(np.uint64)), return_index=True)
            one_each = frequent[one_each]
            counts.append([np.bincount(feature[one_each[bad[one_each] == side]], minlength=len(used)) for side in (False, True)])
        clean, toxic_too = np.min(counts, axis=0)
        marked |= bad & ((toxic_too >= least) & (toxic_too > 10 * clean))[feature]
    return marked


def _summaries(tagged: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """What the document score is made of: a constant, the surest tag, the evidence of all tags, and that per 100 words.

    Long texts gather chance hits, so the sum alone would take them for short toxic ones.
    """
    most = np.zeros(texts)
    np.maximum.at(most, text, tagged)
    doubt = -np.log1p(-np.minimum(tagged, 1 - 1e-6))
    evidence, words = np.bincount(text, doubt, texts), np.bincount(text, minlength=texts)
    return np.stack([np.ones(texts), most, np.log1p(evidence), np.log1p(100 * evidence / np.maximum(words, 1))], 1)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 20, odds: float | None = None) -> Model:
    """Fit the field, then the document score on its marginals.

    ``odds`` is how many toxic documents there are to a clean one where the
    model will be used; by default as many as among ``texts``.
    """
    tokens = read_tokens(texts)
    text, labels = tokens.words.text, _token_labels(tokens, toxic)
    row, _ = _chains(text)
    telling = np.zeros(row[-1] + 1 if len(row) else 0, bool)
    telling[row[labels]] = True
    others = np.flatnonzero(~telling)
    telling[np.random.default_rng(7).permutation(others)[:SAMPLE_CHAINS]] = True
    own = telling[row]
    # every chain is a text of its own here
    weights, chain = _fit_field(tokens.features[own], row[own], labels[own], rounds)
    tagged = marginals(weights[tokens.features].sum(1) + chain[4], text, chain[:4].reshape(2, 2))
    inputs, document = _summaries(tagged, text, len(texts)), np.zeros(4)
    for _ in range(50):  # Newton steps of a ridge logistic regression
        chance = 1 / (1 + np.exp(-np.clip(inputs @ document, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(4)
        document += np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.1 * document)
    if odds and 0 < toxic.sum() < len(toxic):
        document[0] += np.log(odds * (~toxic).sum() / toxic.sum())
    return Model(weights.astype(np.float32), chain, document)


def _fit_field(features: np.ndarray, chain: np.ndarray, labels: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights, and the four transition scores with the constant of the toxic tag, by gradient ascent."""
    used, features = np.unique(features, return_inverse=True)
    features = features.reshape(-1, 1 + len(BEGINNINGS))
    weights, transitions = np.zeros(len(used)), np.zeros((2, 2))
    follows = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    seen = np.bincount(2 * labels[follows - 1] + labels[follows], minlength=4).reshape(2, 2)
    bias = np.log((labels.sum() + 1) / (len(labels) + 2))
    weights_power, transitions_power = np.full(len(used), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        tagged, pairs = _expected(weights[features].sum(1) + bias, chain, transitions)
        slope = np.bincount(features.ravel(), np.repeat(labels - tagged, features.shape[1]), len(used)) - 0.05 * weights
        weights_power += slope**2
        weights += slope / np.sqrt(weights_power)
        slope = seen - pairs - 0.05 * transitions
        transitions_power += slope**2
        transitions += 0.3 * slope / np.sqrt(transitions_power)
    out = np.zeros(WEIGHTS)
    out[used] = weights
    return out, np.append(transitions.ravel(), bias)


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on a bounded sample: up to ``SAMPLE_TOXIC`` rows of ``labels`` with ``toxic`` 1 and ``SAMPLE_CLEAN`` with 0,
    and up to ``SAMPLE_BYTES`` of their texts.

    The score is set to the odds of the two classes among all ``labels``, so it
    does not depend on how many of each are in the sample.
    """
    chosen = [
        labels.where(F.col("toxic") == toxic).select(id_col, "toxic").orderBy(F.xxhash64(id_col), id_col).limit(most)
        for toxic, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))
    ]
    texts = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") <= SAMPLE_BYTES // 16)
    stored = cut_lineage(texts.join(chosen[0].unionAll(chosen[1]), id_col).withColumn("at", F.xxhash64(id_col)))
    sizes = stored.select("at", F.octet_length("text").alias("size")).orderBy("at").toArrow()
    beyond = np.flatnonzero(np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > SAMPLE_BYTES)
    if len(beyond):
        stored = stored.where(F.col("at") < sizes["at"][beyond[0]].as_py())
    sample = stored.orderBy(id_col).toArrow()
    if sample.num_rows == 0:
        return Model(np.zeros(WEIGHTS, np.float32), np.zeros(5), np.array([-1.0, 0.0, 0.0, 0.0]))
    counts = dict(labels.where("toxic in (0, 1)").groupBy(F.col("toxic").cast("int")).count().collect())
    odds = counts[1] / counts[0] if len(counts) == 2 else None
    return fit(sample["text"], sample["toxic"].to_numpy() == 1, odds=odds)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """All input columns with ``toxicity``, from 0 to 1, and ``toxic_spans``, which replace columns of these names.

    Spans are runs of words tagged toxic, as ``(begin, end)`` in characters, end
    exclusive. Null and empty texts have the score of a text without toxic
    words. Rows are scored one by one, so repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 16 MB, whatever the corpus

    def compute(batches):
        weights, chain, document = shared.value
        for batch in pieces(batches, lambda b: b.column(0).field(text_col).cast(pa.string())):
            tokens = read_tokens(batch.column(0).field(text_col).cast(pa.string()))
            words = tokens.words
            tagged = marginals(weights[tokens.features].sum(1) + chain[4], words.text, chain[:4].reshape(2, 2))
            score = 1 / (1 + np.exp(-_summaries(tagged, words.text, batch.num_rows) @ document))
            spans = [[] for _ in range(batch.num_rows)]
            hits = np.flatnonzero(tagged > 0.5)
            _, offsets = text_buffer(batch.column(0).field(text_col).cast(pa.string()))
            for hit in hits.tolist():
                text, a, b = words.text[hit], words.start[hit], words.end[hit]
                spans[text].append((a - offsets[text], b - offsets[text], hit))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array([_in_characters(tokens.data[offsets[i] : offsets[i + 1]], s) for i, s in enumerate(spans)], SPANS)],
                ["doc", "toxicity", "toxic_spans"],
            )

    rows = docs.select(F.struct("*").alias("doc"))
    span = T.StructType().add("begin", "long").add("end", "long")
    found = rows.mapInArrow(compute, T.StructType([*rows.schema]).add("toxicity", "double").add("toxic_spans", T.ArrayType(span)))
    return (
        found.select("doc.*", F.struct("toxicity", "toxic_spans").alias("__found"))
        .withColumns({"toxicity": F.col("__found.toxicity"), "toxic_spans": F.col("__found.toxic_spans")})
        .drop("__found")
    )


SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _in_characters(data: np.ndarray, spans: list[tuple[int, int, int]]) -> list[dict[str, int]]:
    """Byte ranges of tagged words as character ranges, neighbouring words joined."""
    if not spans:
        return []
    at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    out: list[dict[str, int]] = []
    last = None
    for a, b, word in spans:
        if last is not None and word == last + 1:
            out[-1]["end"] = int(at[b])
        else:
            out.append({"begin": int(at[a]), "end": int(at[b])})
        last = word
    return out


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id, kept out of all learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learned_model(spark: SparkSession, data_dir: str) -> Model:
    """Model fitted on documents and labels of ``data_dir`` that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit_on(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(docs.select("doc_id", "text"), learned_model(spark, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans",
    )
