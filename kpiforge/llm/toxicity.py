"""Find toxic words in texts with a linear-chain conditional random field.

Labels say which documents are toxic, not where.  From a bounded sample of labelled documents the
fit first learns which words and word beginnings stand in toxic documents only; those mark the
toxic tokens of toxic documents, and all tokens of clean documents are clean.  A chain of two
states, clean and toxic, is then trained on these labelled tokens.  For a text, the forward and
backward passes give each word its probability of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.text import Words, byte_blocks, in_fold, mix, words
from kpiforge.session import materialize

#: Labelled documents that the fit reads at most, toxic and clean, and the marks that it may keep.
TOXIC_SAMPLE, CLEAN_SAMPLE, MARKS = 2000, 6000, 50_000
#: A mark stands in at least so many toxic documents, and is so much likelier (as a logarithm) there than in clean ones.
LEAST_DOCUMENTS, LEAST_ODDS = 4, 2.0
PREFIXES = (3, 4, 5, 6, 8)
#: Words of a segment, segments of the sample that the chain is trained on at most, and words of overlap in scoring.
SEGMENT, SEGMENTS, CONTEXT = 128, 4000, 24


class Chain(NamedTuple):
    """A fitted model: marks (hashes, sorted) with their odds, and the weights of the chain.

    The weights are: evidence, toxic bias, clean to toxic, toxic to clean, toxic to toxic.
    """

    marks: np.ndarray
    odds: np.ndarray
    weights: np.ndarray


def _marks_of(found: Words) -> list[np.ndarray]:
    return [found.hashes, *(found.prefixes(size) + np.uint64(size) for size in PREFIXES)]


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for row, data, offsets in byte_blocks(batch.column(0)):
            found = words(data, offsets)
            document = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
            pairs = pd.DataFrame({"mark": np.concatenate(_marks_of(found)), "document": np.tile(document, 1 + len(PREFIXES))}).drop_duplicates()
            many = pairs.assign(toxic=toxic[row + pairs["document"]]).groupby("mark")["toxic"].agg(["sum", "count"])
            yield pa.RecordBatch.from_arrays([pa.array(many.index.to_numpy().view(np.int64)), pa.array(many["sum"].to_numpy(np.int64)), pa.array(many["count"].to_numpy(np.int64))], ["mark", "toxic", "documents"])


def evidence(found: Words, marks: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The strongest odds among the marks of each word; 0 for a word without marks."""
    best, index = np.zeros(len(found.hashes)), pd.Index(marks)
    known = np.append(odds, 0.0)
    for hashes in _marks_of(found):
        np.maximum(best, known[index.get_indexer(hashes)], out=best)
    return best


def _odds_along(scores: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Odds of toxic against clean at each step of each row, from the steps before it alone.

    ``scores`` has the steps as rows and the sequences, longest first, as columns.
    """
    enter, leave, stay = np.exp(weights[2:])
    out, before = np.empty_like(scores), np.zeros(scores.shape[1])
    for step in range(len(scores)):
        n = int(np.searchsorted(-lengths, -step))
        before = before[:n]
        before = (enter + before * stay) / (1 + before * leave)
        out[step, :n] = before
        before = before * scores[step, :n]
    return out


def fit_chain(observed: np.ndarray, labels: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of the chain by gradient ascent on the likelihood of labelled sequences of equal length (rows: steps)."""
    weights, slope, power = np.array([1.0, -4.0, -3.0, 0.0, -1.0]), np.zeros(5), np.zeros(5)
    steps, n = observed.shape
    lengths = np.full(n, steps)
    moves = labels[:-1] * 2 + labels[1:]
    seen = np.array([(observed * labels).sum(), labels.sum(), *((moves == k).sum() for k in (1, 2, 3))], float)
    for step in range(1, rounds + 1):
        enter, leave, stay = np.exp(weights[2:])
        local = np.exp(np.clip(weights[0] * observed + weights[1], -50, 50))
        ahead = _odds_along(local, lengths, weights) * local
        behind = np.ones((steps, n))  # odds of the steps after each one, given toxic against clean there
        for k in range(steps - 2, -1, -1):
            rest = local[k + 1] * behind[k + 1]
            behind[k] = (leave + stay * rest) / (1 + enter * rest)
        chance = ahead * behind / (1 + ahead * behind)
        rest = local[1:] * behind[1:]
        joint = np.stack([np.ones_like(rest), enter * rest, ahead[:-1] * leave, ahead[:-1] * stay * rest])
        joint /= joint.sum(0)
        expected = np.array([(observed * chance).sum(), chance.sum(), *joint[1:].sum((1, 2))])
        gradient = (seen - expected) / n - 0.001 * weights
        slope, power = 0.9 * slope + 0.1 * gradient, 0.99 * power + 0.01 * gradient ** 2
        weights = weights + 0.1 * (slope / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    return weights


def word_chances(observed: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of each word to be toxic, given the text that it stands in.

    Long texts go in segments that overlap by CONTEXT words on both sides; what stands further away
    changes a probability by less than rounding does.
    """
    sizes = np.diff(first)
    segments = -(-sizes // SEGMENT)
    order = np.arange(segments.sum()) - np.repeat(np.cumsum(segments) - segments, segments)
    core = np.repeat(first[:-1], segments) + order * SEGMENT
    low, high = np.repeat(first[:-1], segments), np.repeat(first[1:], segments)
    enter, leave, stay = np.exp(weights[2:])
    local = np.exp(np.clip(weights[0] * observed + weights[1], -50, 50))
    steps = SEGMENT + 2 * CONTEXT
    at = core - CONTEXT + np.arange(steps)[:, None]
    inside = (at >= low) & (at < high)
    scores = np.where(inside, local[np.clip(at, 0, max(0, len(local) - 1))], 1.0) if len(local) else np.ones(at.shape)
    ahead, behind = np.empty_like(scores), np.empty_like(scores)
    before, after = np.zeros(len(core)), np.ones(len(core))
    for step in range(steps):
        before = np.where(inside[step], (enter + before * stay) / (1 + before * leave) * scores[step], 0.0)
        ahead[step] = before
    for step in range(steps - 1, -1, -1):
        behind[step] = after
        rest = scores[step] * after
        after = np.where(inside[step], (leave + stay * rest) / (1 + enter * rest), 1.0)
    odds = np.zeros(len(observed))
    own = slice(CONTEXT, CONTEXT + SEGMENT)
    odds[at[own][inside[own]]] = (ahead[own] * behind[own])[inside[own]]
    return odds / (1 + odds)


def _cut(peaks: pd.DataFrame) -> float:
    """The evidence from which a word of a toxic document counts as toxic: half-way where the two kinds of documents part best."""
    toxic, clean = (np.sort(peaks.loc[peaks["toxic"] == k, "peak"].to_numpy()) for k in (1, 0))
    levels = np.unique(peaks["peak"])
    missed, wrong = np.searchsorted(toxic, levels) / max(1, len(toxic)), 1 - np.searchsorted(clean, levels) / max(1, len(clean))
    best = int(np.argmin(missed + 4 * wrong))
    return (levels[best] + levels[max(0, best - 1)]) / 2


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5) -> Chain:
    """Learn from documents labelled toxic or not whose id is outside the held-out fold.

    At most TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean ones are read, chosen by a hash of their id;
    the chain is trained on at most SEGMENTS segments of these, chosen by a hash of their words and
    place.  Everything else covers all documents.
    Without labelled documents nothing is marked, and every text gets a chance near 0.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~in_fold(F.col("doc_id"), folds))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id")).limit(most) for value, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most the two samples' ids
    sample = materialize(documents.select("doc_id", "text").join(ids, "doc_id").select("text", "toxic").dropDuplicates(["text"]))
    totals = sample.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    toxic, clean = int(totals.get(1, 0)), int(totals.get(0, 0))
    counts = sample.mapInArrow(_count_marks, "mark long, toxic long, documents long").groupBy("mark").agg(F.sum("toxic").alias("t"), F.sum("documents").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    marks = counts.withColumn("odds", odds).filter((F.col("t") >= LEAST_DOCUMENTS) & (F.col("odds") > LEAST_ODDS)).orderBy(F.desc("odds"), F.desc("t"), "mark").limit(MARKS)
    marks = marks.select("mark", "odds").toPandas()
    hashes = marks["mark"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, values = hashes[order], marks["odds"].to_numpy(float)[order]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic_rows = batch.column(1).to_numpy(zero_copy_only=False)
            for row, data, offsets in byte_blocks(batch.column(0)):
                found = words(data, offsets)
                seen = evidence(found, hashes, values)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes)])
                parts = [(int(toxic_rows[row + d]), sums[min(a + SEGMENT, found.first[d + 1])] - sums[a] + np.uint64(a - found.first[d]), np.resize(np.append(seen[a:min(a + SEGMENT, found.first[d + 1])], np.zeros(SEGMENT)), SEGMENT))
                         for d in range(len(offsets) - 1) for a in range(found.first[d], found.first[d + 1], SEGMENT)]
                keys = mix(np.array([key for _, key, _ in parts], np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([t for t, *_ in parts], pa.int32()), pa.array(keys), pa.array([x.astype(np.float32).tobytes() for *_, x in parts], pa.binary())],
                                                 ["toxic", "key", "seen"])

    def peaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column(0)):
                found = words(data, offsets)
                filled = np.diff(found.first) > 0
                peak = np.zeros(len(filled))
                if filled.any():
                    peak[filled] = np.maximum.reduceat(evidence(found, hashes, values), found.first[:-1][filled])
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(filled)), pa.array(peak)], ["toxic", "peak"])

    rows = sample.mapInArrow(segments, "toxic int, key long, seen binary").orderBy("key", "toxic", "seen").limit(SEGMENTS).toPandas()
    if not len(hashes) or not len(rows):
        return Chain(hashes, values, np.array([1.0, -6.0, -3.0, 0.0, -1.0]))
    observed = np.stack([np.frombuffer(x, np.float32) for x in rows["seen"]], axis=1).astype(float)
    labelled = (observed >= _cut(sample.mapInArrow(peaks, "toxic int, peak double").toPandas())) & (rows["toxic"].to_numpy() == 1)
    return Chain(hashes, values, fit_chain(observed, labelled.astype(int)))


def _judged(texts: pa.Array, model: Chain) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, letter numbers of its bytes, words, chance of each word, and of each text's likeliest word."""
    for row, data, offsets in byte_blocks(texts):
        found = words(data, offsets)
        chance = word_chances(evidence(found, model.marks, model.odds), found.first, model.weights)
        scores, filled = np.zeros(len(offsets) - 1), np.diff(found.first) > 0
        if filled.any():
            scores[filled] = np.maximum.reduceat(chance, found.first[:-1][filled])
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        yield row, letters - np.repeat(letters[offsets[:-1]], np.diff(offsets) + (np.arange(len(scores)) == len(scores) - 1)), found, chance, scores


def score_toxicity(documents: DataFrame, model: Chain) -> DataFrame:
    """How likely each whole text holds toxic words, and where: doc_id, score, spans.

    The score is the chance of its likeliest word; spans are the characters (start, end) of words
    more likely toxic than not.  A null or blank text scores 0; repeated rows are scored each; an
    empty table gives no rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # at most MARKS numbers
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, letters, found, chance, scores in _judged(batch.column(1), shared.value):
                spans: list[list[dict]] = [[] for _ in scores]
                hits = np.flatnonzero(chance >= 0.5)
                for hit, d in zip(hits, np.searchsorted(found.first, hits, "right") - 1, strict=True):
                    spans[d].append({"start": letters[found.starts[hit]], "end": letters[found.ends[hit] - 1] + 1})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores), pa.array(spans, span)], ["doc_id", "score", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def keep_clean(documents: DataFrame, model: Chain) -> DataFrame:
    """The documents that are not more likely toxic than not, with all their columns; null and empty texts stay."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # at most MARKS numbers

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(scores for *_, scores in _judged(texts, shared.value))]))

    return documents.filter(score("text") < 0.5)
