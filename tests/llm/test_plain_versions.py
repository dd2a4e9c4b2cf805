"""Models and joins against plain versions that hold everything in memory, on texts made up for the test."""

import collections
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from kpiforge.llm import context_tree
from kpiforge.llm.context_tree import DEPTH, score_documents
from kpiforge.llm.jaccard_join import near_duplicates
from kpiforge.llm.language import language_shares


def made_up_texts(seed, n, words=40, most=30):
    chance = random.Random(seed)
    known = ["".join(chance.choice("abcde") for _ in range(chance.randrange(1, 6))) for _ in range(words)]
    return [" ".join(chance.choice(known) for _ in range(chance.randrange(most))) for _ in range(n)]


def log_kt(a, b):
    """Logarithm of the Krichevsky-Trofimov probability of a zeros and b ones."""
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - 2 * math.lgamma(0.5) - math.lgamma(a + b + 1)


def test_counts_of_a_shard_add_up_in_a_stream(monkeypatch):
    monkeypatch.setattr(context_tree, "SHARD_KEYS", 5)
    chance, total, batches = np.random.default_rng(7), collections.Counter(), []
    for _ in range(40):
        keys = np.unique(chance.integers(0, 60, 12).astype(np.uint64) | chance.choice([0, 1 << 63], 12).astype(np.uint64))
        counts = chance.integers(1, 9, len(keys))
        total.update(dict(zip(keys.tolist(), counts.tolist())))
        batches.append(pa.RecordBatch.from_pydict({"shard": [3], "keys": [keys.tobytes()], "counts": [counts.tobytes()]}))
    row, = next(context_tree._merge_shard(iter(batches))).to_pylist()
    found = dict(zip(np.frombuffer(row["keys"], np.uint64).tolist(), np.frombuffer(row["counts"], np.int64).tolist()))
    words = {k: n for k, n in total.items() if k >> 63}
    assert found == total and list(found) == sorted(found)
    assert (row["shard"], row["strings"], row["tokens"], row["distinct"]) == (3, sum(total.values()) - sum(words.values()), sum(words.values()), len(words))


@pytest.mark.parametrize("share, block", [(1 << 27, 16 << 20), (20, 300)])
def test_context_tree_equals_a_recursive_one(spark, monkeypatch, share, block):
    """Also with many small blocks of texts, and with shards that answer them in several shares."""
    for name, value in (("SHARE_STRINGS", share), ("BLOCK_BYTES", block)):
        monkeypatch.setattr(context_tree, name, value)
    texts = dict(enumerate(made_up_texts(1, 60)))
    rows = {r.doc_id: r for r in score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}

    def decisions(text):
        """Each bit with the bits of its byte so far and the bytes before, nearest first."""
        stream = " ".join(text.split()).encode() + b"\n"
        padded = b"\n" * DEPTH + stream
        for i, byte in enumerate(stream):
            bits = f"{byte:08b}"
            for k in range(8):
                yield bits[:k], padded[i:i + DEPTH][::-1], int(bits[k])

    counts = {}
    for i, text in texts.items():
        if not rows[i].held_out:
            for prefix, context, bit in decisions(text):
                for depth in range(DEPTH + 1):
                    counts.setdefault((prefix, context[:depth]), [0, 0])[bit] += 1
    children, mixed = {}, {}
    for prefix, context in counts:
        if context:
            children.setdefault((prefix, context[:-1]), []).append((prefix, context))
    for node in sorted(counts, key=lambda x: -len(x[1])):
        own = log_kt(*counts[node])
        mixed[node] = own if len(node[1]) == DEPTH else np.logaddexp(own, sum(mixed[x] for x in children[node])) - math.log(2)

    def chance(prefix, context, bit, depth=0):
        node = (prefix, context[:depth])
        pair = counts.get(node, [0, 0])
        guess = (pair[bit] + 0.5) / (sum(pair) + 1)
        if depth == DEPTH:
            return guess
        below = sum(mixed[x] for x in children.get(node, []))
        weight = 1 / (1 + math.exp(min(700, below - log_kt(*pair))))
        return weight * guess + (1 - weight) * chance(prefix, context, bit, depth + 1)

    for i, text in texts.items():
        assert abs(rows[i].score - sum(math.log10(chance(*d)) for d in decisions(text))) < 1e-6 * max(1, abs(rows[i].score))
    assert any(r.held_out for r in rows.values())


def test_near_duplicates_equal_all_pairs(spark):
    """Every pair of texts with a similarity of 0.8 or more is linked, and no other."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(60):
        base = [chance.choice(words) for _ in range(chance.randrange(5, 200))]
        texts.append(base)
        for _ in range(chance.randrange(4)):
            copy = list(base)
            for _ in range(chance.randrange(1, 5)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(copy)
    grams = [{tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    links, parent = [0] * len(texts), list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a] += 1
            links[b] += 1
            parent[max(root(a), root(b))] = min(root(a), root(b))
    rows = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    found = {r.doc_id: (r.class_id, r.n_links) for r in rows}
    assert found == {i: (root(i), links[i]) for i in range(len(texts))} and sum(links) > 20


def test_language_shares_equal_a_plain_mixture():
    """With two languages that both stay in the mixture, the shares are those of plain expectation-maximisation."""
    random_ = np.random.default_rng(3)
    model = np.log(random_.dirichlet(np.ones(50) * 0.3, 2) + 1e-6)
    words = [random_.choice(50, 4, p=np.exp(model[k]) / np.exp(model[k]).sum()) for k in (0, 0, 1) for _ in range(60)]
    slots = np.concatenate(words)
    ends = np.zeros(len(slots), bool)
    ends[3::4] = True
    found = language_shares(slots, np.array([0, len(slots)]), ends, model)[0]
    logs = np.array([[model[k][w].sum() for k in range(2)] for w in words])
    shares, likelihood = np.array([0.5, 0.5]), np.exp(logs - logs.max(axis=1, keepdims=True))
    for _ in range(500):
        joint = likelihood * shares
        shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    assert np.allclose(found, shares, atol=0.02) and abs(found[0] - 2 / 3) < 0.15
