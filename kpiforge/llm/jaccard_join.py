"""Find near-duplicate texts: a chosen-path join on the Jaccard similarity of their word n-grams.

In each run a text follows a path: at every step it moves on to the one of its n-grams that a hash
of the path so far puts first, so similar texts tend to take the same path.  Texts on one path
form a bucket; while a bucket is large it is split by the next step.  Within small buckets all
texts are compared exactly, and enough runs are made to reach the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.text import byte_blocks, mix, words
from kpiforge.session import materialize

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.99
#: Buckets of more texts are split by another step, if one is left; larger ones are compared in blocks.
STEPS, SMALL, BLOCK = 3, 256, 1024


def runs_for(recall: float, similarity: float, steps: int = STEPS) -> int:
    """Runs after which a pair of this similarity has met with the wanted chance, even at the last step."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** steps))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's first one; a shorter text has one of all its words."""
    found = words(data, offsets)
    hashes, count = found.hashes, np.diff(found.first)
    sums = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - np.repeat(found.first[:-1], count)
    left = np.repeat(count, count) - place
    for k in range(size):
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[:max(0, len(hashes) - k)] = hashes[k:]
        sums += np.where(left > k, mix(ahead + np.uint64(k)), np.uint64(0))
    keep = (left >= size) | (place == 0)
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(keep)])[found.first]


def _paths(size: int, runs: int):
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column(1)):
                tokens, first = shingles(data, offsets, size)
                filled = np.flatnonzero(np.diff(first))
                if not len(filled):
                    continue
                starts, many = first[filled], np.diff(first)[filled]
                out = []
                for run in range(runs):
                    path = np.full(len(filled), run + 1, np.uint64)
                    for _ in range(STEPS):
                        path = mix(path)
                        path = mix(path ^ np.minimum.reduceat(mix(tokens ^ np.repeat(path, many)), starts))
                        out.append(path.view(np.int64))
                steps = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(out, axis=1).ravel()), STEPS)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * runs), steps.cast(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1).take(pa.array(filled)), lists], ["text_id", "paths"])

    return paths


def _buckets(texts: DataFrame, size: int, runs: int) -> DataFrame:
    """Which texts meet where: bucket, run, text_id, members.  Buckets with the same members as another are left out."""
    paths = texts.mapInArrow(_paths(size, runs), "text_id long, paths array<array<long>>").dropDuplicates(["text_id"])
    rows = materialize(paths.select("text_id", F.posexplode("paths").alias("run", "path")))
    settled = None
    for step in range(STEPS):
        key = F.col("path")[step]
        counts = rows.groupBy(key.alias("bucket")).agg(F.count("*").alias("members")).filter("members > 1")
        last = step == STEPS - 1
        rows = rows.withColumn("bucket", key).join(counts, "bucket")
        done = rows if last else rows.filter(F.col("members") <= SMALL)
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.filter(F.col("members") > SMALL).drop("bucket", "members")
    settled = materialize(settled.select("bucket", "run", "text_id", "members"))
    marks = settled.groupBy("bucket", "members").agg(F.bit_xor(F.xxhash64("text_id")).alias("mark"))
    kept = marks.groupBy("members", "mark").agg(F.min("bucket").alias("bucket")).select("bucket")
    return settled.join(kept, "bucket")


def _meetings(size: int, runs: int):
    """Each text with its n-grams, once for every bucket, and in a large bucket once for every pair of blocks with its own."""
    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, places = (batch.column(i) for i in (0, 1, 3))
            for row, data, offsets in byte_blocks(batch.column(2)):
                tokens, first = shingles(data, offsets, size)
                rows = []
                for d in range(len(offsets) - 1):
                    own = np.unique((tokens[first[d]:first[d + 1]] >> np.uint64(32)).astype(np.uint32)).tobytes()
                    text, met = ids[row + d].as_py(), places[row + d].as_py()
                    buckets = np.zeros(runs, np.int64)
                    for place in met:
                        buckets[place["run"]] = place["bucket"]
                    for place in met:
                        blocks = -(-place["members"] // BLOCK)
                        block = text % blocks
                        rows += [(place["bucket"], min(block, k), max(block, k), block, place["run"], text, copies[row + d].as_py(), buckets.tobytes(), own) for k in range(blocks)]
                columns = list(zip(*rows, strict=True)) or [[]] * 9
                kinds = (pa.int64(), *[pa.int32()] * 4, pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], MEETING)

    return meetings


MEETING = ["bucket", "low", "high", "block", "run", "text_id", "copies", "buckets", "tokens"]


def _common(sets: list[np.ndarray], most: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    fresh = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max()) + 1 if len(column) else 0, most):
        a, b = np.searchsorted(column, (start, start + most))
        table = np.zeros((len(sets), min(most, int(column[b - 1]) - start + 1)), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    return common


def _links(similarity: float):
    """Compare the texts of one bucket, or of two of its blocks: per text its links and the smallest text that it hangs together with."""
    def links(table: pa.Table) -> pa.Table:
        # a text may stand on several rows of one document
        table = table.take(np.unique(table["text_id"].to_numpy(), return_index=True)[1])
        ids, run = table["text_id"].to_numpy(), table["run"][0].as_py()
        sets = [np.frombuffer(x.as_py(), np.uint32) for x in table["tokens"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = _common(sets)
        alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        block = table["block"].to_numpy()
        if table["low"][0].as_py() != table["high"][0].as_py():
            alike &= block[:, None] != block
        np.fill_diagonal(alike, False)
        copies = table["copies"].to_numpy()
        buckets = np.stack([np.frombuffer(x.as_py(), np.int64) for x in table["buckets"]])
        # a pair that meets in several buckets counts in that of the first run only
        counted = alike.copy()
        for earlier in range(run):
            own = buckets[:, earlier]
            counted &= (own[:, None] != own) | (own == 0)
        root = np.arange(len(ids))
        while True:
            lower = np.minimum(root, np.where(alike, root, len(ids)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        return pa.table({"text_id": ids, "links": (counted @ copies.astype(np.float64)).astype(np.int64), "root": ids[root]}).filter(pa.array(alike.any(axis=1)))

    return links


def connected(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as (a, b): node, component (its smallest node)."""
    both = materialize(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        stepped = materialize(stepped)
        labels = stepped.select("node", F.col("next").alias("component"))
        if stepped.filter("next < component").isEmpty():
            return labels


def text_classes(known: DataFrame, size: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Classes of distinct texts: text_id, class_id (smallest doc_id), n_links, first (the text's smallest doc_id), chosen.

    ``known`` has text_id (null for blank texts), doc_id and text; one text of each class is chosen.
    """
    runs = runs_for(recall, similarity)
    known = known.filter("text_id is not null")
    texts = materialize(known.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    buckets = _buckets(known.select("text_id", "text"), size, runs)
    places = buckets.groupBy("text_id").agg(F.collect_list(F.struct("run", "bucket", "members")).alias("places"))  # one for each run at most
    wanted = places.join(texts, "text_id")
    one = known.join(wanted, "text_id").filter(F.col("doc_id").eqNullSafe(F.col("first"))).select("text_id", "copies", "text", "places")
    meetings = one.mapInArrow(_meetings(size, runs), "bucket long, low int, high int, block int, run int, text_id long, copies long, buckets binary, tokens binary")
    links = materialize(meetings.groupBy("bucket", "low", "high").applyInArrow(_links(similarity), "text_id long, links long, root long"))
    components = connected(links.select(F.col("text_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "text_id")
    totals = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    grouped = texts.join(components, "text_id", "left").join(totals, "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
    order = F.struct(F.col("first").isNull().alias("none"), "first", "text_id")
    heads = grouped.groupBy("component").agg(F.min(order).alias("head"))
    return grouped.join(heads, "component").select(
        "text_id", F.col("head.first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "first",
        (F.col("text_id") == F.col("head.text_id")).alias("chosen"))


def _text_id() -> Column:
    """Stands for a text; null for one without words."""
    return F.when(F.coalesce(F.regexp_like("text", F.lit(r"[^ \t-\r]")), F.lit(False)), F.xxhash64("text"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Classes of near-duplicate texts: doc_id, class_id (smallest doc_id in it), n_links (other documents that are similar).

    Words are lower-cased and split at white space.  Equal texts always link.  A null or blank text
    is alone in its class.  Repeated rows are documents of their own; an empty table gives no
    rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    known = documents.select(F.col("doc_id").cast("long"), _text_id().alias("text_id"), "text")
    found = text_classes(known).select("text_id", "class_id", "n_links")
    return known.select("doc_id", "text_id").join(found, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest doc_id, with all its columns.

    Null and blank texts have no duplicates and stay.
    """
    row = documents.select(_text_id().alias("text_id"), F.struct(*documents.columns).alias("row"))
    found = text_classes(documents.select(F.col("doc_id").cast("long"), _text_id().alias("text_id"), "text"))
    kept = row.join(found.filter("chosen").select("text_id", "first"), "text_id").filter(F.col("row.doc_id").eqNullSafe(F.col("first")))
    again = F.row_number().over(Window.partitionBy("text_id").orderBy("first"))
    return kept.withColumn("again", again).filter("again = 1").select("row.*").unionByName(row.filter("text_id is null").select("row.*"))
