"""Delete later copies of runs of lines that occur more than once in a corpus.

The lines of all documents form sequences of line ids.  Their suffixes are ranked by their first
1, 2, 4, ... lines: each round ranks a suffix by its rank so far and that of the suffix as many
lines further on, which is prefix doubling.  Suffixes that are alone with their prefix take no
further part.  Two suffixes lie in one interval of the suffix array with a common prefix of m
lines if the ranks of two overlapping windows agree; the shortest such prefix that holds enough
words shows a repeated run, and the intervals of all its lines together show its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import materialize

MIN_WORDS = 50
#: The most frequent keys of a join, and the parts into which each of them is spread.
HOT_KEYS, PARTS = 1000, 64


def _bare(text: Column) -> Column:
    """Without the white space around it."""
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def _join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join rows with a table that has each key once and how often it occurs (``count``).

    A very common line or passage stands in a large share of all rows.  The most frequent keys are
    therefore spread over several tasks, and so are rows without a key, which match nothing.
    """
    hot = F.broadcast(counted.orderBy(F.desc("count"), *keys).limit(HOT_KEYS).select(*keys, F.lit(PARTS).alias("_parts")))  # HOT_KEYS rows
    spread, known = F.xxhash64("row", "line"), F.lit(True)
    for key in keys:
        known &= F.col(key).isNotNull()
    part = F.when(~known, -1 - F.pmod(spread, F.lit(1000))).otherwise(F.pmod(spread, F.coalesce("_parts", F.lit(1))))
    rows = rows.join(hot, keys, "left").withColumn("_part", part).drop("_parts")
    counted = counted.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)).cast("long") - 1))).drop("_parts", "count")
    return rows.join(counted, [*keys, "_part"], how).drop("_part")


def _next_ranks(pairs: DataFrame, rank: str, name: str) -> DataFrame:
    """Rank each pair of a rank and a following one by how many suffixes with the same rank are followed by a smaller one.

    The followers of a common line are added up by their highest bits first, then within these groups.
    """
    high = F.shiftright("_following", 56).alias("_high")
    smaller = [Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for by, order in (((rank,), "_high"), ((rank, "_high"), "_following"))]
    groups = pairs.groupBy(rank, high).agg(F.sum("count").alias("_all")).withColumn("_before", F.coalesce(F.sum("_all").over(smaller[0]), F.lit(0)))
    within = pairs.withColumn("_high", high).withColumn("_within", F.coalesce(F.sum("count").over(smaller[1]), F.lit(0)))
    return within.join(groups.drop("_all"), [rank, "_high"]).select(rank, "_following", "count", (F.col(rank) + F.col("_before") + F.col("_within")).alias(name))


def line_suffixes(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Suffixes of the line sequences whose first line occurs at least twice.

    Columns: doc_id (the largest number for null), row (stands for id and text together), line (number among the lines that are
    not blank), words, and r0, r1, ... the rank by the first 1, 2, 4, ... lines; null if no other
    suffix begins with the same ones.
    """
    keyed = documents.filter("text is not null").select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), F.split(_bare(F.col("text")), r"\n\s*").alias("lines"))
    line = _bare(F.col("content"))
    lines = materialize(keyed.select("doc_id", "row", F.posexplode("lines").alias("line", "content")).select(
        "doc_id", "row", "line", F.regexp_count(line, F.lit(r"\S+")).alias("words"), F.xxhash64(line).alias("r0")).filter("words > 0"))
    many = materialize(lines.groupBy("r0").count().filter("count > 1"))
    suffixes = materialize(_join_counted(lines, many, ["r0"], "inner").dropDuplicates(["row", "line"]))

    inside = Window.partitionBy("row").orderBy("line")
    for level in range((min_words - 1).bit_length() - 1):
        ahead, rank, following = 1 << level, f"r{level}", F.col("_following")
        # a suffix counts as continued only if all lines in between are repeated ones, too
        joined = F.lead("line", ahead).over(inside) == F.col("line") + ahead
        suffixes = suffixes.withColumn("_following", F.when(joined, F.lead(rank, ahead).over(inside)))
        pairs = suffixes.filter(F.col(rank).isNotNull() & following.isNotNull()).groupBy(rank, "_following").count().filter("count > 1")
        ranks = materialize(_next_ranks(pairs, rank, f"r{level + 1}"))
        suffixes = materialize(_join_counted(suffixes, ranks, [rank, "_following"], "left").drop("_following"))
    return suffixes


def _intervals(min_words: int, levels: int):
    """For each line the shortest run from it, and to it, that holds enough words: start, end and the interval it lies in."""
    def whole_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch])
            last = kept["row"].to_numpy() == kept["row"].iloc[-1] if len(kept) else np.zeros(0, bool)
            if not last.all():
                yield kept[~last]
                kept = kept[last]
        if kept is not None and len(kept):
            yield kept

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_rows(batches):
            n = len(rows)
            row, line = rows["row"].to_numpy(), rows["line"].to_numpy()
            broken = np.flatnonzero((row[1:] != row[:-1]) | (line[1:] != line[:-1] + 1)) + 1
            bounds = np.concatenate([[0], broken, [n]])
            stretch = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            total = np.concatenate([[0], np.cumsum(rows["words"].to_numpy())])
            start, end = np.arange(n), np.searchsorted(total, total[:-1] + min_words)
            until = np.arange(1, n + 1)
            since = np.searchsorted(total, total[1:] - min_words, "right") - 1
            forward, backward = end <= bounds[stretch + 1], since >= bounds[stretch]
            spans = np.unique(np.concatenate([np.stack([start, end], 1)[forward], np.stack([since, until], 1)[backward]]), axis=0)
            if not len(spans):
                continue
            start, end = spans.T
            level = np.minimum(np.frexp(end - start)[1] - 1, levels)
            ranks = np.stack([rows[f"r{k}"].to_numpy() for k in range(levels + 1)])
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy()[start], "row": row[start], "start": line[start], "end": line[end - 1] + 1,
                "lines": end - start, "head": ranks[level, start], "tail": ranks[level, end - (1 << level)]}).query("head != 0 and tail != 0")

    return runs


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated line runs of ``min_words`` or more: doc_id, row, start, end (lines that are not blank).

    The copy in the smallest doc_id, and there the first one, is not among them.  Runs overlap:
    a long run is told by several short ones.
    """
    suffixes = line_suffixes(documents, min_words)
    levels = (min_words - 1).bit_length() - 1
    suffixes = suffixes.na.fill(0, [f"r{k}" for k in range(levels + 1)])
    ordered = suffixes.repartition("row").sortWithinPartitions("row", "line")
    found = ordered.mapInPandas(_intervals(min_words, levels), "doc_id long, row long, start int, end int, lines int, head long, tail long")
    found = materialize(found)
    interval = ["lines", "head", "tail"]
    place = F.struct("doc_id", "row", "start", "end")
    first = found.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    later = found.join(first, interval).filter((F.col("row") != F.col("first.row")) | (F.col("start") >= F.col("first.end")))
    return later.select("doc_id", "row", "start", "end")


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated line runs deleted; one with nothing left goes.

    Lines count as equal apart from white space around them.  Each line keeps its copy in the
    smallest doc_id.  Rows repeated in full keep one if they hold ``min_words``, and short or
    blank documents and null texts stay as they are.  All columns are kept; an empty table gives
    an empty table.
    """
    later = repeated_runs(documents, min_words)
    runs = later.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("_runs"))
    text = F.col("document.text")
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("_row"), F.struct(*documents.columns).alias("document"))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("document.doc_id"))
    long = F.size(F.split(_bare(text), r"\s+")) >= min_words
    keyed = keyed.withColumn("_copy", copy).filter((F.col("_copy") == 1) | text.isNull() | ~long)

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) if t is not None else None for t, s in zip(texts, spans, strict=True)], dtype=object)

    cut, once = F.col("_runs").isNotNull(), rest.asNondeterministic()  # or the filter and the result would each cut all texts
    joined = keyed.join(runs, "_row", "left").withColumn("_rest", once(F.when(cut, text), "_runs")).filter(~cut | F.col("_rest").isNotNull())
    return joined.select(*(F.when(cut, F.col("_rest")).otherwise(text).alias("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def _without(text: str, spans: np.ndarray) -> str | None:
    """The text without the given runs of its lines that are not blank; None if only blank lines are left."""
    starts, ends = spans >> 32, spans & 0xFFFFFFFF
    change = np.zeros(2 + ends.max(), np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone, kept, number, filled = np.cumsum(change) > 0, [], 0, False
    for line in text.split("\n"):
        blank = not line.strip(" \t\r\f\v")
        if blank or number >= len(gone) or not gone[number]:
            kept.append(line)
            filled |= not blank
        number += not blank
    return "\n".join(kept) if filled else None
