"""Learned operators against direct calculations and held-out accuracy on small corpora made up for the test."""

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kpiforge.llm.context_tree import score_documents
from kpiforge.llm.language import fit_languages, identify_languages, keep_identified
from kpiforge.llm.text import byte_blocks, words
from kpiforge.llm.toxicity import fit_toxicity, keep_clean, score_toxicity, word_chances

TEXTS = "doc_id long, text string, lang string, held_out string"


def test_word_hashes_tell_words_apart():
    texts = ["One two  TWO\n", "", None, " one\ttwo", "onetwo"]
    (_, data, offsets), = byte_blocks(pa.array(texts))
    found = words(data, offsets)
    assert np.diff(found.first).tolist() == [3, 0, 0, 2, 1]
    one, two, again, first, second, joined = found.hashes.tolist()
    assert (one, two) == (first, second) and two == again and len({one, two, joined}) == 3


def test_word_chances_match_all_labellings():
    observed, weights = np.array([0.0, 2.0, 0.5, 3.0, 0.0]), np.array([1.2, -2.0, -1.0, 0.3, 0.7])
    moves = {(0, 0): 0.0, (0, 1): weights[2], (1, 0): weights[3], (1, 1): weights[4]}
    total, toxic = 0.0, np.zeros(5)
    for labels in itertools.product((0, 1), repeat=5):
        score = sum(weights[0] * x + weights[1] for x, y in zip(observed, labels) if y)
        score += sum(moves[m] for m in zip((0, *labels), labels))
        total += math.exp(score)
        toxic += math.exp(score) * np.array(labels)
    assert word_chances(observed, np.array([0, 5]), weights) == pytest.approx(toxic / total)


def test_context_tree_learns_and_base_is_exact(spark):
    random.seed(3)
    rows = [(i, " ".join(random.choice(["alpha", "beta", "gamma delta", "Epsilon"]) for _ in range(40)), None, None) for i in range(80)]
    rows += [(90, None, None, None), (91, "", "x", None), (92, "unseen", None, "x"), (93, "  two \n\n words\t", None, "x")]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, TEXTS)).collect()}
    counts = {}
    for i, text, _, _ in rows:
        if zlib.crc32(str(i).encode()) % 10:
            for word in [*(text or "").lower().split(), "\n"]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text, _, _ in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert found[i].base_score == pytest.approx(base) and found[i].n_tokens == len(tokens)
        assert found[i].n_known == sum(t in counts for t in tokens) and found[i].train_tokens == total
        assert found[i].n_bytes == len(" ".join((text or "").split())) + 1
        assert found[i].bits_per_byte == pytest.approx(-found[i].score / math.log10(2) / found[i].n_bytes)
    long = [r for r in found.values() if r.n_tokens > 20 and r.held_out]
    assert long and all(r.score > r.base_score for r in long) and all(r.score < 0 for r in found.values())


def test_languages_and_mixtures(spark):
    random.seed(4)
    vocabulary = {"aa": ["banana", "cabala", "salad"], "bb": ["minim", "visit", "civic"]}
    rows = [(i, " ".join(random.choices(vocabulary[k], k=20)), k, "x") for i, k in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, "aa", None), (101, "123 !", None, None), (102, " ".join(["banana"] * 30 + ["civic"] * 20), None, None), (0, rows[0][1], "aa", "x")]
    frame = spark.createDataFrame(rows, TEXTS)
    model = fit_languages(frame)
    found = identify_languages(frame, model).collect()
    assert len(found) == len(rows)
    named = {r.doc_id: r for r in found}
    assert all(named[i].lang_pred == k for i, _, k, _ in rows[:60])
    assert named[100].lang_pred == named[101].lang_pred == "und" and named[100].score == 0
    assert named[102].lang_pred == "aa" and named[102].shares == pytest.approx({"aa": 0.6, "bb": 0.4}, abs=0.05)
    kept = keep_identified(frame, model)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {*range(60), 102}
    nothing = fit_languages(frame.filter("doc_id > 200"))
    assert {r.lang_pred for r in identify_languages(frame, nothing).collect()} == {"und"}


def test_toxic_words_are_found(spark):
    random.seed(6)
    plain = [f"word{i}" for i in range(50)]
    rows, labels = [], []
    for i in range(300):
        text = random.choices(plain, k=30)
        if i % 3 == 0:
            text[random.randrange(30)] = random.choice(["vilething", "vileword", "vileness"])
        rows.append((i, " ".join(text), None, None))
        labels.append((i, int(i % 3 == 0)))
    rows += [(900, None, None, None), (901, "", None, None), (902, "é vilest " + "word1 " * 500, None, None)]
    frame, marks = spark.createDataFrame(rows, TEXTS), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(frame, marks)
    found = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((found[i].score >= 0.5) == (i % 3 == 0) for i in held) >= 0.95 * len(held)
    assert found[900].score == found[901].score == 0
    assert [(s.start, s.end) for s in found[902].spans] == [(2, 8)]
    assert {900, 901} <= {r.doc_id for r in keep_clean(frame, model).collect()} and 902 not in {r.doc_id for r in keep_clean(frame, model).collect()}
    nothing = fit_toxicity(frame, marks.filter("doc_id < 0"))
    assert keep_clean(frame, nothing).count() == len(rows)
