"""The tagger's marginals against a plain word-by-word computation."""

import numpy as np
import pytest

from ledgerlens.llm import toxicity


def word_by_word(scores, transitions):
    """Chance of the tag and expected transitions of one text."""
    own, step = np.stack([np.ones(len(scores)), np.exp(scores)], 1), np.exp(transitions)
    forward, backward = [own[0] / own[0].sum()], [np.ones(2)]
    for word in own[1:]:
        state = forward[-1] @ step * word
        forward.append(state / state.sum())
    for word in own[:0:-1]:
        state = step @ (word * backward[-1])
        backward.append(state / state.sum())
    backward.reverse()
    both = np.array(forward) * backward
    pairs = np.zeros((2, 2))
    for t in range(1, len(own)):
        pair = forward[t - 1][:, None] * step * own[t] * backward[t]
        pairs += pair / pair.sum()
    return both[:, 1] / both.sum(1), pairs


def test_marginals_reach_over_texts_of_any_length():
    rng = np.random.default_rng(1)
    transitions = np.array([[1.5, -2.0], [-1.0, 2.5]])
    lengths = [1, 64, 65, 3, 1000, 128, 2, 129, 64 * 7]
    text = np.repeat(np.arange(len(lengths)) * 2, lengths)  # texts without words have no number here
    scores = rng.normal(-1, 3, len(text))
    scores[::97] = 40 * np.sign(scores[::97])
    expected = [word_by_word(np.clip(scores[text == n], -30, 30), transitions) for n in np.unique(text)]
    found, pairs = toxicity._expected(scores, text, transitions)
    assert found == pytest.approx(np.concatenate([e[0] for e in expected]), abs=1e-9)
    assert found == pytest.approx(toxicity.marginals(scores, text, transitions))
    assert pairs == pytest.approx(sum(e[1] for e in expected))


def test_sample_is_bounded_in_bytes(spark, monkeypatch):
    # made up: every third text is toxic, and one is far longer than the rest
    texts = [("awful words here " if n % 3 == 0 else "kind words here ") * (4000 if n == 1 else 2) for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) toxic")
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda sample, toxic, odds: seen.append((len(sample), sum(map(len, sample.to_pylist())), odds)))
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 1000)
    toxicity.fit_on(docs, labels)
    (rows, size, odds), = seen
    assert 900 < size <= 1000 and rows < 60 and odds == 0.5
