"""Searches, duplicates, tokens and packing against brute force and exact round trips."""

import bisect
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from kpiforge.llm.collision_search import nearest_by_collisions, search_by_collisions
from kpiforge.llm import encoding
from kpiforge.llm.encoding import BytePieces, WordPieces, encode_and_decode, encoded_texts, vocabulary
from kpiforge.llm.impact_search import search_by_impact, top_by_inner_product
from kpiforge.llm.jaccard_join import near_duplicates, without_near_duplicates
from kpiforge.llm.packing import pack, pieces, plan
from kpiforge.llm.token_counts import length_histogram, quantile, tokens_at_limit
from kpiforge.llm.vector_shards import everything, nearest, usable_vectors

TEXTS = ["", None, "  ", "a  b", "\t x\n\n y ", "It's O'REILLY's <|endoftext|> x<|startoftext|>", "ÅΣΑΣ ΟΔΟΣ. ß İi", "word\x1c!\x85z\xa0q　你好!!! 123",
         "🙂🙂‍👩 \x00\x07", "x" * 5000, "Two lines\nof plain text.\nEnd", "naïve café, déjà vu", "a \x1cb", "a\x1f b", "a\nb\x1d", "Space before \na line feed. \nEnd"]


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=16).tolist(), 1) for i in range(400)]
    rows += [rows[7], (1000, None, 1), (1050, [1.0, None] * 8, 1), (1100, [float("nan")] * 16, 1), (1150, [0.0] * 16, 1), (1200, rows[0][1], 1), (1250, [1.0, 2.0], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), {r[0]: np.array(r[1]) for r in rows[:400]} | {1200: np.array(rows[0][1])}


def test_exact_search(vectors):
    frame, known = vectors
    whole = {i: np.floor(v * 256) for i, v in known.items()} | {1150: np.zeros(16)}
    found = {}
    for r in top_by_inner_product(frame, 5, 50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in whole if i % 50 == 0}
    for query, best in found.items():
        scores = sorted(((-int(whole[query] @ v), i) for i, v in whole.items() if i != query))[:5]
        assert best == [(i, -s) for s, i in scores]


def test_approximate_search(vectors, spark):
    frame, known = vectors
    found = nearest_by_collisions(frame, 20, 20).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        true = sorted(((-known[query] @ v, i) for i, v in known.items() if i != query))[:20]
        hits += len({i for _, i in true} & set(rows["vec_id"]))
        assert np.allclose(rows["score"], [known[query] @ known[i] for i in rows["vec_id"]], rtol=1e-12)
    assert hits >= 0.9 * len(found) and len(found) == 20 * sum(i % 20 == 0 for i in known)
    assert nearest_by_collisions(frame.limit(0)).count() == 0


@pytest.mark.parametrize("kind, width", [("clusters", 96), ("normal", 64), ("uneven", 64)])
def test_recall_without_comparing_most_rows(kind, width):
    random = np.random.default_rng(width)
    vectors = random.normal(size=(20000, width))
    if kind == "clusters":
        vectors = 0.3 * vectors + random.normal(size=(200, width))[random.integers(0, 200, 20000)]
    if kind == "uneven":
        vectors *= random.lognormal(0, 0.5, size=(20000, 1))
    asked = np.arange(7, 20000, 400)
    found = search_by_collisions(20)(vectors)(vectors[asked], [np.array([i]) for i in asked])
    true = everything(vectors)(vectors[asked], [np.array([i]) for i in asked])
    hits = [np.isin(rows[np.argsort(-scores)[:20]], places).sum() for (places, _), (rows, scores) in zip(found, true, strict=True)]
    assert np.mean(hits) >= 0.9 * 20 and np.mean([len(places) for places, _ in found]) < 0.4 * 20000


def test_exact_search_of_large_values_and_repeated_ids(spark):
    random = np.random.default_rng(9)
    vectors = random.integers(0, 256, (600, 784)).astype(float)
    asked = np.arange(0, 600, 30)
    for (places, scores), query in zip(search_by_impact(5)(vectors)(vectors[asked], [np.array([i]) for i in asked]), asked, strict=True):
        true = vectors @ vectors[query]
        true[query] = -1
        assert sorted(scores, reverse=True)[:5] == sorted(true, reverse=True)[:5] and query not in places
    rows = [(0 if i < 20 else i, random.integers(-9, 9, 8).astype(float).tolist()) for i in range(500)]
    found = top_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 5, 1000, 1).collect()
    best = sorted((-max(int(np.dot(v, q)) for i, q in rows if i == 0), j) for j, v in rows if j)[:5]
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(j, -s) for s, j in best]


def test_many_shards_and_batches(vectors, spark):
    """Shards of a few rows, with rows and queries in several Arrow batches, give what one shard gives."""
    frame, setting = vectors[0], "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole, before = usable_vectors(frame, nonzero=True), spark.conf.get(setting)
    spark.conf.set(setting, 7)
    found = {tuple(r) for r in nearest(whole, 7, 3, everything, "double", 30).collect()}
    spark.conf.set(setting, before)
    true = {tuple(r) for r in nearest(whole, 7, 3, everything, "double").collect()}
    assert {r[:3] for r in found} == {r[:3] for r in true} and len(found) > 100


def best_fit(lengths, capacity):
    """Sequences that best-fit decreasing needs."""
    room = []
    for length in sorted(lengths, reverse=True):
        place = bisect.bisect_left(room, length)
        left = room.pop(place) if place < len(room) else capacity
        bisect.insort(room, left - length)
    return len(room)


@pytest.mark.parametrize("draw", [lambda r: r.integers(1, 2049, 5000), lambda r: r.integers(600, 1101, 5000), lambda r: np.clip(r.lognormal(6, 1, 8000), 1, 2048).astype(int),
                                  lambda r: r.choice([700, 683, 682, 1024, 5], 3000)])
def test_no_more_sequences_than_best_fit(draw):
    lengths = draw(np.random.default_rng(4))
    values, counts = np.unique(lengths, return_counts=True)
    places = plan(dict(zip(values.tolist(), counts.tolist())))
    assert (places["sequence"] + places["copies"]).max() <= best_fit(lengths.tolist(), 2048)
    assert places.groupby("length")["copies"].sum().to_dict() == dict(zip(values.tolist(), counts.tolist()))


def test_tokens_equal_the_library(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_str(vocabulary(name))
        encoded = {r.doc_id: r for r in (encode_and_decode if name[0] == "w" else encoded_texts)(frame, vocabulary(name)).collect()}
        for i, text in enumerate(TEXTS):
            ids = library.encode(text or "", add_special_tokens=False).ids
            if name[0] == "w":
                assert (encoded[i].ids, encoded[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
            else:
                assert np.frombuffer(encoded[i].ids, "<u4").tolist() == ids


@pytest.mark.parametrize("make, name", [(WordPieces, "word_bpe_49k.json"), (BytePieces, "byte_bpe_50k.json")])
def test_irregular_and_long_texts(make, name, monkeypatch):
    """White space of all kinds and stretches of a few characters give the library's ids."""
    library, random = Tokenizer.from_str(vocabulary(name)), np.random.default_rng(6)
    letters = list("ab  \n\t'sé.,1\x1c\x85\xa0　你🙂\r-T")
    texts = ["".join(random.choice(letters, size)) for size in random.integers(0, 80, 3000)]
    for length in (1 << 20, 7):
        monkeypatch.setattr(encoding, "STRETCH", length)
        encoder = make(vocabulary(name))
        for text in texts:
            found = encoder(text)
            assert np.frombuffer(found if name[0] == "b" else found[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing(spark):
    frame = spark.createDataFrame([*enumerate(TEXTS), (9, TEXTS[9])], "doc_id long, text string")
    cut = pieces(frame, vocabulary("byte_bpe_50k.json"), 64)
    packed = pack(cut, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == cut.count()
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all() and ends.max() <= 64
    text = b"".join(packed[packed["doc_id"] == 5].sort_values("piece")["ids"])
    assert np.frombuffer(text, "<u4").tolist() == [*Tokenizer.from_str(vocabulary("byte_bpe_50k.json")).encode(TEXTS[5], add_special_tokens=False).ids, 0]
    places = plan({60: 5, 4: 2, 2: 6, 30: 4, 34: 1}, 64)
    assert (places["sequence"] + places["copies"]).max() == -(-(300 + 8 + 12 + 120 + 34) // 64)
    assert pack(cut.limit(0), 64).count() == 0


def test_sequences_hold_their_tokens(spark):
    texts = {1: "Two lines, \nof plain text.", 2: "Another text.", 3: "word " * 3000}
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    rows = pack_sequences(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").orderBy("doc_id", "piece").collect()
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == i), "<u4").tolist()
        assert library.decode(ids[:-1]) == text and ids == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_length_histogram(spark):
    lengths = [0, 3, 3, 5, 2000, 5000, None]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    known = [n for n in lengths if n is not None]
    for r in histogram.collect():
        assert r.tokens_within == sum(min(n, r.n_tokens) for n in known) and r.documents_over == sum(n > r.n_tokens for n in known)
    assert quantile(histogram, 0.5) == 3 and tokens_at_limit(histogram, 100) == 211


def test_near_duplicates(spark):
    random.seed(8)
    base = [f"w{random.randrange(5000)}" for _ in range(300)]
    near = [base[:k] + ["changed"] + base[k + 1:] for k in (10, 100, 200)]
    far = [f"w{random.randrange(5000)}" for _ in range(300)]
    texts = [base, *near, base, far, far[:150] + base[:150]]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(20, None, "x"), (21, "", "x"), (22, "two words", None), (23, "Two  words", None), (0, " ".join(base), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates(frame).collect()}
    assert found == {*((i, 0, 5) for i in range(5)), (5, 5, 0), (6, 6, 0), (20, 20, 0), (21, 21, 0), (22, 22, 1), (23, 22, 1)}
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [0, 5, 6, 20, 21, 22]
    assert near_duplicates(frame.limit(0)).count() == 0
