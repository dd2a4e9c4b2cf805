"""Language-model scores of texts by context-tree weighting over bytes.

Every byte is coded as eight binary decisions.  For each decision there is a tree of contexts:
the root knows nothing, a node at depth d knows the d bytes before.  A node predicts with the
Krichevsky-Trofimov estimate of its own counts, and the tree mixes all depths with the weights
that the counts of the training texts give them.  A text is scored as its lower-cased words,
each followed by one space, the last by a line feed, so scores are comparable with a word model.

Nothing of the corpus passes through one task: byte strings are counted per input partition,
merged in shards that hold whole subtrees, and every block of texts asks the shards for the
probabilities of just the byte strings that it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.text import LOWER, SPACE, byte_blocks, in_fold, mix, words
from kpiforge.session import materialize

#: Bytes of context at the deepest level, and the levels that are mixed outside the shards.
DEPTH, UPPER = 5, 2
BLOCK_BYTES = 16 << 20
SHARD_KEYS = 1 << 20
#: A shard with more byte strings of the corpus than this answers the blocks in several shares.
SHARE_STRINGS = 1 << 27
END = 10
_WORD = np.uint64(1 << 63)
_BYTE = np.uint64(8)

_HALF = np.array([math.lgamma(k + 0.5) for k in range(4096)]) - math.lgamma(0.5)
_WHOLE = np.array([math.lgamma(k + 1.0) for k in range(4096)])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    x = np.maximum(x, 1.0)
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    def half(k):
        return np.where(k < 4096, _HALF[np.minimum(k, 4095).astype(np.int64)], _log_gamma(k + 0.5) - math.lgamma(0.5))

    total = zeros + ones
    whole = np.where(total < 4096, _WHOLE[np.minimum(total, 4095).astype(np.int64)], _log_gamma(total + 1.0))
    return half(zeros) + half(ones) - whole


def stop_weight(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against the subtree below it, from their log probabilities."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def byte_strings(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The texts as word streams: per byte, the byte and its context as one number, and each text's places.

    The lowest eight bits are the byte, the next eight the byte before it, and so on; before a
    text stand line feeds.
    """
    lined = np.insert(data, offsets[1:], END)
    last = offsets[1:] + np.arange(len(offsets) - 1)
    blank = SPACE[lined]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    begins = np.concatenate([[0], last[:-1] + 1])
    keep[last[kept[last + 1] == kept[begins]]] = True
    ends = np.cumsum(keep)[last]
    stream = np.where(blank, np.uint8(32), LOWER[lined])[keep]
    stream[ends - 1] = END
    symbols = stream.astype(np.uint64)
    codes = symbols.copy()
    for k in range(1, depth + 1):
        codes[k:] |= symbols[:-k] << np.uint64(8 * k)
    places = np.concatenate([[0], ends])
    padding = int.from_bytes(bytes([END]) * depth, "little")
    for k in range(depth):
        at = places[:-1] + k
        at = at[at < places[1:]]
        known = np.uint64((1 << 8 * (k + 1)) - 1)
        codes[at] = (codes[at] & known) | np.uint64((padding << 8 * (k + 1)) & ((1 << 8 * (depth + 1)) - 1))
    return codes, places


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Words are dealt by hash, byte strings by their last two context bytes, so that a shard has whole subtrees."""
    subtree = mix((keys >> _BYTE) & np.uint64((1 << 8 * UPPER) - 1))
    return (np.where(keys >= _WORD, keys, subtree) % np.uint64(shards)).astype(np.int64)


def _dealt(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each shard, in key order."""
    shard = _shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in range(shards):
        if bounds[k] < bounds[k + 1]:
            yield k, order[bounds[k]:bounds[k + 1]]


def _keys_of(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = [], []
    for values in (byte_strings(data, offsets, depth)[0], words(data, offsets).hashes | _WORD):
        own, many = np.unique(values, return_counts=True)
        keys.append(own)
        counts.append(many)
    return np.concatenate(keys), np.concatenate(counts)


def _count(shards: int, depth: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def dealt():
            merged, many = _merge(keys, counts)
            rows = [(k, merged[at].tobytes(), many[at].tobytes()) for k, at in _dealt(merged, shards)]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])

        for batch in batches:
            for _, data, offsets in byte_blocks(batch.column(0)):
                own, many = _keys_of(data, offsets, depth)
                keys.append(own)
                counts.append(many)
                held += len(own)
                if held > 4 * SHARD_KEYS:
                    merged = _merge(keys, counts)
                    keys, counts, held = [merged[0]], [merged[1]], 0
                    if len(merged[0]) > 4 * SHARD_KEYS:
                        yield dealt()
                        keys, counts = [], []
        if keys:
            yield dealt()

    return count


def _unpack(column: pa.Array | pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of a shard as they arrive: those of a common context come from every partition and may be many times as large as their sum."""
    keys, counts, held = [], [], 0
    for batch in batches:
        shard = batch["shard"][:1]
        for own, many in zip(_unpack(batch["keys"], np.uint64), _unpack(batch["counts"], np.int64), strict=True):
            keys.append(own)
            counts.append(many)
            held += len(own)
            if held > SHARD_KEYS + 2 * len(keys[0]):
                merged = _merge(keys, counts)
                keys, counts, held = [merged[0]], [merged[1]], len(merged[0])
    merged, many = _merge(keys, counts)
    split = int(np.searchsorted(merged, _WORD))
    yield pa.RecordBatch.from_arrays([shard, pa.array([merged.tobytes()], pa.binary()), pa.array([many.tobytes()], pa.binary()),
                                      *(pa.array([int(x)], pa.int64()) for x in (many[:split].sum(), many[split:].sum(), len(merged) - split))], MODEL)


MODEL = ["shard", "keys", "counts", "strings", "tokens", "distinct"]


def _decisions(keys: np.ndarray, counts: np.ndarray, depth: int) -> Iterator[tuple]:
    """For each of the eight bits: rows in tree order, their node numbers at the depth, and zeros and ones."""
    context = np.zeros(len(keys), np.uint64)
    for k in range(1, depth + 1):
        context = (context << _BYTE) | ((keys >> np.uint64(8 * k)) & np.uint64(255))
    symbol = keys & np.uint64(255)
    for bit in range(8):
        prefix = (symbol | np.uint64(256)) >> np.uint64(8 - bit)
        ordered = (prefix << np.uint64(8 * depth)) | context
        order = np.argsort(ordered)
        one = ((symbol >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)[order]
        n = counts[order].astype(np.float64)
        yield order, ordered[order], np.where(one, 0, n), np.where(one, n, 0), one


def _subtrees(ordered: np.ndarray, zeros: np.ndarray, ones: np.ndarray, one: np.ndarray, depth: int):
    """Mix the depths from the deepest up to UPPER: chance of each row's bit, node starts, log probability of each node."""
    below, starts, chance = None, None, None
    for d in range(depth, UPPER - 1, -1):
        node = ordered >> np.uint64(8 * (depth - d))
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        a, b = np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
        own = kt_log_probability(a, b)
        size = np.diff(np.append(first, len(ordered)))
        guess = np.where(one, np.repeat((b + 0.5) / (a + b + 1), size), np.repeat((a + 0.5) / (a + b + 1), size))
        if below is None:
            below, chance = own, guess
        else:
            inner = np.add.reduceat(below, np.searchsorted(starts, first))
            weight = np.repeat(stop_weight(own, inner), size)
            chance = weight * guess + (1 - weight) * chance
            below = np.logaddexp(own, inner) - math.log(2)
        starts = first
    return chance, starts, below


def _upper_nodes(depth: int):
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
                keys, counts = np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)
                strings = keys < _WORD
                keys, counts = keys[strings], counts[strings]
                if not len(keys):
                    continue
                for _, ordered, zeros, ones, one in _decisions(keys, counts, depth):
                    _, starts, below = _subtrees(ordered, zeros, ones, one, depth)
                    node = (ordered[starts] >> np.uint64(8 * (depth - 1))).astype(np.int64)
                    yield pd.DataFrame({"node": node, "zeros": np.add.reduceat(zeros, starts), "ones": np.add.reduceat(ones, starts), "below": below}).groupby("node", as_index=False).sum()

    return nodes


def _upper_weights(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """For each bit prefix and last byte: what depths 0 and 1 add to the chance of a one, and the weight left for deeper contexts."""
    one_deep = {c: np.zeros(1 << 16) for c in ("zeros", "ones", "below")}
    for c, values in one_deep.items():
        values[rows["node"].to_numpy()] = rows[c].to_numpy()
    a, b = one_deep["zeros"], one_deep["ones"]
    own = kt_log_probability(a, b)
    weight = stop_weight(own, one_deep["below"])
    mixed = np.logaddexp(own, one_deep["below"]) - math.log(2)
    root_a, root_b = a.reshape(256, 256).sum(1), b.reshape(256, 256).sum(1)
    root = np.repeat(stop_weight(kt_log_probability(root_a, root_b), mixed.reshape(256, 256).sum(1)), 256)
    guess = (b + 0.5) / (a + b + 1)
    root_guess = np.repeat((root_b + 0.5) / (root_a + root_b + 1), 256)
    return {"one": root * root_guess + (1 - root) * weight * guess, "zero": root * (1 - root_guess) + (1 - root) * weight * (1 - guess), "left": (1 - root) * (1 - weight)}


def _answer(depth: int, upper):
    """What blocks of texts ask a shard for: log10 probabilities of byte strings, training counts of words."""
    def answer(model: pa.Table, asked: pa.Table) -> pa.Table:
        wanted = _unpack(asked["keys"], np.uint64)
        new = np.unique(np.concatenate([np.zeros(0, np.uint64), *wanted]))
        keys, counts = _merge([*_unpack(model["keys"], np.uint64), new],
                              [*_unpack(model["counts"], np.int64), np.zeros(len(new), np.int64)])
        values = np.zeros(len(keys))
        split = int(np.searchsorted(keys, _WORD))
        values[split:] = counts[split:]
        if split:
            top = upper.value
            for order, ordered, zeros, ones, one in _decisions(keys[:split], counts[:split], depth):
                chance, _, _ = _subtrees(ordered, zeros, ones, one, depth)
                node = (ordered >> np.uint64(8 * (depth - 1))).astype(np.int64)
                values[order] += np.log10(np.where(one, top["one"][node], top["zero"][node]) + top["left"][node] * chance)
        replies = [values[np.searchsorted(keys, x)].tobytes() for x in wanted]
        return pa.table({"block": asked["block"], "shard": asked["shard"], "replies": pa.array(replies, pa.binary())})

    return answer


def _block_keys(texts: pa.Table, depth: int) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(_keys_of(data, offsets, depth)[0] for _, data, offsets in byte_blocks(texts["text"]))]))


def _ask(shards: int, depth: int, shares: dict[int, int]):
    def ask(texts: pa.Table) -> pa.Table:
        keys, block = _block_keys(texts, depth), texts["block"][0].as_py()
        dealt = [(block, k, block % shares.get(k, 1), keys[at].tobytes()) for k, at in _dealt(keys, shards)]
        kinds = {"block": pa.int64(), "shard": pa.int64(), "share": pa.int64(), "keys": pa.binary()}
        return pa.table({name: pa.array([row[i] for row in dealt], kind) for i, (name, kind) in enumerate(kinds.items())})

    return ask


def _score(shards: int, depth: int, tokens: int, distinct: int, endings: int):
    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        keys = _block_keys(texts, depth)
        values, got = np.zeros(len(keys)), dict(zip(replies["shard"].to_pylist(), _unpack(replies["replies"], np.float64), strict=True))
        for k, at in _dealt(keys, shards):
            values[at] = got[k]
        index, parts = pd.Index(keys), []
        floor = math.log10(tokens + 0.1 * (distinct + 1))
        for row, data, offsets in byte_blocks(texts["text"]):
            codes, places = byte_strings(data, offsets, depth)
            total, n_bytes = np.add.reduceat(values[index.get_indexer(codes)], places[:-1]), np.diff(places).astype(np.int64)
            found = words(data, offsets)
            seen = values[index.get_indexer(found.hashes | _WORD)] if len(found.hashes) else np.zeros(0)
            base = np.concatenate([[0], np.cumsum(np.log10(seen + 0.1) - floor)])[found.first]
            known = np.concatenate([[0], np.cumsum(seen > 0)])[found.first]
            part = texts.slice(row, len(offsets) - 1)
            parts.append(pa.table({
                "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": np.diff(found.first) + 1, "n_known": np.diff(known) + int(endings > 0),
                "train_tokens": np.full(part.num_rows, tokens, np.int64), "base_score": np.diff(base) + math.log10(endings + 0.1) - floor, "score": total,
                "n_bytes": n_bytes, "bits_per_byte": -total * math.log2(10) / n_bytes}))
        return pa.concat_tables(parts)

    return score


def score_documents(documents: DataFrame, folds: int = 10, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every text under a context-tree model and under a plain word model.

    Both learn from the rows whose id is outside the held-out fold (``text.in_fold``).  The word
    model (``base_score``) adds 0.1 to the count of each word and counts the end of a text as a
    word.  ``n_bytes`` is the number of bytes that ``score`` covers, with white space normalised and
    the end of the text as one byte; ``bits_per_byte`` compares texts of any length.  A null text counts as empty and scores its end alone; repeated rows are scored each;
    an empty table gives no rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), in_fold(F.col("doc_id"), folds).alias("held_out"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    blocks = 1 + size[0] // BLOCK_BYTES
    shards = 15 + blocks

    counted = texts.filter(~F.col("held_out")).select("text").mapInArrow(_count(shards, depth), "shard long, keys binary, counts binary")
    model = materialize(counted.groupBy("shard").applyInArrow(
        _merge_shard, "shard long, keys binary, counts binary, strings long, tokens long, distinct long"))
    upper = model.mapInPandas(_upper_nodes(depth), "node long, zeros double, ones double, below double").groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below")))
    # a node is one of 256 bit prefixes after one of 256 bytes: at most 65,536 rows
    weights = spark.sparkContext.broadcast(_upper_weights(upper.toPandas()))

    # listed are only shards with more than SHARE_STRINGS strings, so one for each 128 MB of text at most
    large = F.collect_list(F.when(F.col("strings") >= SHARE_STRINGS, F.struct("shard", "strings")))
    tokens, distinct, listed = model.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct")), large).first()
    shares = {r.shard: 1 + r.strings // SHARE_STRINGS for r in listed}

    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block")
    placed = texts.select(block, "doc_id", "text", "held_out").repartition(int(blocks), "block")
    asked = placed.groupBy("block").applyInArrow(_ask(shards, depth, shares), "block long, shard long, share long, keys binary")
    answering = model.select("shard", F.explode(F.sequence(F.lit(0), F.expr(f"strings div {SHARE_STRINGS}"))).alias("share"), "keys", "counts")
    replies = answering.groupBy("shard", "share").cogroup(asked.groupBy("shard", "share")).applyInArrow(_answer(depth, weights), "block long, shard long, replies binary")
    return placed.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        _score(shards, depth, tokens + size[1], distinct + int(size[1] > 0), size[1]),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long, bits_per_byte double")
