"""Languages of texts, as mixtures: a document may be written in several.

Each language has the frequencies of its three-byte strings.  A word is as likely in a language
as its strings; expectation-maximisation then finds the proportions of languages that explain the
words of a document best.  A language counts only if it raises the likelihood by more than it
costs to name it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.context_tree import END, byte_strings
from kpiforge.llm.text import byte_blocks, in_fold, mix

SLOTS, ROUNDS = 1 << 15, 10
UNKNOWN = "und"
#: What another language costs, in natural logarithms for each binary order of the number of words.
PENALTY = 2.0


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, places = byte_strings(data, offsets, 2)
    return (mix(codes) >> np.uint64(49)).astype(np.int64), places


def fit_languages(documents: DataFrame, folds: int = 5) -> tuple[list[str], np.ndarray]:
    """The languages, and the log probability of each slot of byte strings in each.

    Learns from all rows with a language whose id is outside the held-out fold.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in byte_blocks(batch.column(0)):
                slots, places = _slots(data, offsets)
                of = names[row:row + len(offsets) - 1]
                for name in set(of):
                    own = np.bincount(slots[np.repeat(of == name, np.diff(places))], minlength=SLOTS)
                    totals[name] = totals.get(name, 0) + own
        for name, many in totals.items():
            used = np.flatnonzero(many)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(many[used])], ["lang", "slot", "n"])

    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~in_fold(F.col("doc_id"), folds)).select("text", "lang")
    # at most SLOTS rows for each language
    rows = known.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), SLOTS), 0.05)
    counts[np.searchsorted(names, rows["lang"].to_numpy(object)) if names else [], rows["slot"].to_numpy(np.int64)] += rows["n"].to_numpy(float)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32) if names else counts


def _mixture(likelihood: np.ndarray, first: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the given shares: new shares, and each document's log likelihood under the last ones tried."""
    sizes = np.diff(first)
    for _ in range(rounds):
        joint = likelihood * np.repeat(shares, sizes, axis=0)
        total = joint.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(joint / total, first[:-1], axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log(total[:, 0]), first[:-1])


def language_shares(slots: np.ndarray, places: np.ndarray, separators: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Share of each language (columns) in each document, 0 for those not worth naming."""
    ends = np.flatnonzero(separators) + 1
    starts = np.concatenate([[0], ends[:-1]])
    logs = np.stack([np.add.reduceat(language[slots], starts) for language in model], axis=1)
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
    first = np.searchsorted(starts, places)
    sizes = np.diff(first)
    shares, _ = _mixture(likelihood, first, np.full((len(sizes), len(model)), 1 / len(model)), ROUNDS)
    order = np.argsort(-shares, axis=1)
    alone = np.add.reduceat(logs - logs.max(axis=1, keepdims=True), first[:-1], axis=0)
    order[:, 0] = np.argmax(alone, axis=1) if len(model) == 1 else order[:, 0]
    rank = np.argsort(order, axis=1)
    best = (rank == 0).astype(float)
    value = np.take_along_axis(alone, order[:, :1], axis=1)[:, 0]
    for many in range(2, len(model) + 1):
        # a share of less than one word can't pay for a name
        open_ = np.flatnonzero(np.take_along_axis(shares, order[:, many - 1:many], axis=1)[:, 0] * sizes >= 1)
        if not len(open_):
            break
        chosen = np.zeros(len(sizes), bool)
        chosen[open_] = True
        part = likelihood[np.repeat(chosen, sizes)]
        begin = np.where(rank[open_] < many, shares[open_], 0)
        tried, reached = _mixture(part, np.concatenate([[0], np.cumsum(sizes[open_])]), begin / begin.sum(axis=1, keepdims=True), ROUNDS // 2)
        cost = (many - 1) * PENALTY * np.log2(sizes[open_] + 1)
        better = reached - cost > value[open_]
        best[open_[better]], value[open_[better]] = tried[better], (reached - cost)[better]
    return best


def _judged(texts: pa.Array, letters: pa.Array, model: tuple[list[str], np.ndarray]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """Per block of texts: first row, shares of the languages, and the main language."""
    names, logs = model
    lettered = letters.to_numpy(zero_copy_only=False).astype(bool)
    for row, data, offsets in byte_blocks(texts):
        n = len(offsets) - 1
        shares = np.zeros((n, max(1, len(names))))
        if names:
            codes, places = byte_strings(data, offsets, 2)
            last = codes & np.uint64(255)
            shares = language_shares((mix(codes) >> np.uint64(49)).astype(np.int64), places, (last == 32) | (last == END), logs)
            shares[~lettered[row:row + n]] = 0
        yield row, shares, [names[k] if many else UNKNOWN for k, many in zip(shares.argmax(axis=1), shares.any(axis=1), strict=True)]


def _has_letter() -> Column:
    return F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))


def identify_languages(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The languages of every whole text: doc_id, lang_pred (the main one), score (its share), shares (all named ones).

    A text that is null or has no letter, or any text if no language was learned, is ``und`` with
    score 0.  Repeated rows are judged each; an empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers for each language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value[0]
        for batch in batches:
            for row, shares, main in _judged(batch.column(1), batch.column(2), shared.value):
                named = pa.array([[(names[k], s[k]) for k in np.flatnonzero(s > 0)] for s in shares], pa.map_(pa.string(), pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(main)), pa.array(main, pa.string()), pa.array(np.minimum(shares.max(axis=1), 1.0)), named],
                                                 ["doc_id", "lang_pred", "score", "shares"])

    return documents.select(F.col("doc_id").cast("long"), "text", _has_letter().alias("letters")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, shares map<string,double>")


def keep_identified(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The documents written in some language, with all their columns; a null ``lang`` becomes the main language found."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers for each language

    @F.arrow_udf("string")
    def main_language(texts: pa.Array, letters: pa.Array) -> pa.Array:
        return pa.array([name for *_, main in _judged(texts, letters, shared.value) for name in main], pa.string())

    once = main_language.asNondeterministic()  # or the filter and the result would each judge all texts, in workers of their own
    judged = documents.select(F.struct(*documents.columns).alias("document"), once("text", _has_letter()).alias("main")).filter(F.col("main") != UNKNOWN)
    return judged.select(*(F.coalesce(F.col("document.lang"), "main").alias("lang") if c == "lang" else F.col("document")[c].alias(c) for c in documents.columns))
