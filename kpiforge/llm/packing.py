"""Pack documents into fixed-length training sequences with as little waste as possible.

Only lengths matter for a packing, and there are few: the plan is made from the histogram of
lengths.  Starting with the longest, it looks for one, two or three lengths that fill the rest of
a sequence exactly, and makes as many such sequences as the counts allow; what cannot be filled
exactly is packed best fit at the end.  Exact sequences can use up the short documents that others
need, so plans with fewer kinds of them are made too, and the shortest plan is taken.  Spark then numbers the documents of each length across
partitions and reads off each one's place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.encoding import encoded_texts
from kpiforge.session import materialize

CAPACITY, END = 2048, 0
#: More documents of one length than there can be.
_NUMBERS = 1 << 50


def pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Every text as tokens with the end token 0, cut where it exceeds a sequence: doc_id, piece, start, length, ids.

    The first piece takes the remainder, so all later ones are full.  A null or empty text is its
    end token alone.
    """
    ended = encoded_texts(documents, tokenizer_json).select("doc_id", F.concat("ids", F.lit(END.to_bytes(4, "little"))).alias("all"))
    ended = ended.withColumn("size", (F.octet_length("all") / 4).cast("long"))
    first = F.pmod(F.col("size") - 1, F.lit(capacity)) + 1
    cut = ended.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / capacity))))
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, first).otherwise(capacity)
    return cut.select("doc_id", F.col("piece").cast("int"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                      F.substring("all", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids"))


def _exact_fill(counts: np.ndarray, gap: int, most: int) -> list[int] | None:
    """One, two or three available lengths, ``most`` at most, that sum to ``gap``, the longest first."""
    if not most:
        return None
    if counts[gap]:
        return [gap]
    if most == 1:
        return None
    there = counts[:gap + 1] > 0
    pairs = there & there[::-1]
    if gap % 2 == 0:
        pairs[gap // 2] = counts[gap // 2] > 1
    if pairs.any():
        longest = int(np.flatnonzero(pairs)[-1])
        return [longest, gap - longest]
    if most == 2:
        return None
    size = 2 * (gap + 1)
    sums = np.rint(np.fft.irfft(np.fft.rfft(there, size) ** 2, size))[:gap + 1] > 0
    for longest in np.flatnonzero(there & sums[::-1])[::-1]:
        counts[longest] -= 1
        rest = _exact_fill(counts, gap - longest, 2) if gap > longest else None
        counts[longest] += 1
        if rest:
            return [int(longest), *rest]
    return None


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the documents of each length go, for any number of documents, in as few sequences as any plan needs.

    A row says that of the documents with this length, those numbered from ``number`` on, in
    ``copies`` sequences from ``sequence`` on, stand at ``offset``.
    """
    least = -(-sum(length * n for length, n in histogram.items()) // capacity)
    best = None
    for most in (3, 2, 1, 0):  # documents that fill a sequence exactly, besides the first; with 0 all are packed best fit
        made = _plan(histogram, capacity, most)
        if best is None or made[1] < best[1]:
            best = made
        if best[1] == least:
            break
    return pd.DataFrame(best[0], columns=["length", "number", "sequence", "copies", "offset"]).astype("int64")


def _plan(histogram: dict[int, int], capacity: int, most: int) -> tuple[list[tuple], int]:
    """Rows of a plan, and how many sequences it needs."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    given, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    left = counts.copy()
    for exact in (True, False) if most else (False,):
        for longest in range(capacity, 0, -1):
            while left[longest]:
                chosen, gap = [longest], capacity - longest
                left[longest] -= 1
                while gap:
                    filled = _exact_fill(left, gap, most) if exact else None
                    fits = np.flatnonzero(left[:gap + 1]) if filled is None else []
                    more = filled or ([int(fits[-1])] if len(fits) else [])
                    if not more:
                        break
                    for length in more:
                        left[length] -= 1
                    chosen += more
                    gap -= sum(more)
                lengths, times = np.unique(chosen, return_counts=True)
                np.add.at(left, lengths, times)
                if exact and gap:
                    break
                copies = int((left[lengths] // times).min())
                offset = 0
                for length in chosen:
                    rows.append((length, given[length], sequence, copies, offset))
                    given[length] += copies
                    left[length] -= copies
                    offset += length
                sequence += copies
    return rows, sequence


def pack(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row with a ``length`` from 1 to ``capacity`` its place: sequence_id and offset.

    Rows of equal length are exchangeable, repeated rows get a place each, and an empty table
    gives no rows.  All other columns are kept.
    """
    # the checkpoint's partitions stay as they are, so they can be counted and then numbered
    fixed = materialize(rows.select("length", F.struct(*rows.columns).alias("row")))
    placed = fixed.withColumn("part", F.spark_partition_id())
    counts = placed.groupBy("part", "length").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    shared = fixed.sparkSession.sparkContext.broadcast(plan(histogram, capacity).sort_values(["length", "number"]))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("part", "length").orderBy("row"))
    numbered = placed.withColumn("own", own).join(starts, ["part", "length"])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        table = shared.value
        length, number = lengths.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(table["length"].to_numpy() * _NUMBERS + table["number"].to_numpy(), length * _NUMBERS + number, "right") - 1
        sequence = table["sequence"].to_numpy()[at] + number - table["number"].to_numpy()[at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(table["offset"].to_numpy()[at])], ["sequence_id", "offset"])

    return numbered.withColumn("place", place("length", F.col("before") + F.col("own") - 1)).select("row.*", "place.*")
