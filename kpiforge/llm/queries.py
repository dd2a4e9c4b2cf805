"""The operators applied to whole tables of a dataset folder.

Each function takes (spark, dataset_dir) and returns one DataFrame.  Token ids and texts are
returned as digests, so that results stay small.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import centroids, collision_search, context_tree, encoding, impact_search, jaccard_join, language, packing, repeated_lines, sentence_pieces, token_counts, toxicity
from kpiforge.llm.text import in_fold
from kpiforge.session import materialize

WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dataset_dir}/{name}.parquet")


def top_matches(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The five best exact matches of every fiftieth vector."""
    return impact_search.top_by_inner_product(_table(spark, dataset_dir, "embeddings"))


def text_likelihood(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How likely each text is under a context-tree model and a word model of the corpus, to find odd text."""
    return context_tree.score_documents(_table(spark, dataset_dir, "documents"))


def token_digests(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Digests of each text's token ids and of what they decode to, to compare two corpora or tokenizers."""
    encoded = encoding.encode_and_decode(_table(spark, dataset_dir, "documents"), encoding.vocabulary(WORD_VOCABULARY))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, dataset_dir, "documents"))


def packed_sequences(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every piece of every text with its place in a training sequence, and a checksum of its token ids."""
    pieces = packing.pieces(_table(spark, dataset_dir, "documents"), encoding.vocabulary(BYTE_VOCABULARY))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def context_limits(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What every context limit keeps of the corpus, in texts and tokens."""
    return token_counts.length_histogram(token_counts.document_lengths(_table(spark, dataset_dir, "documents"), encoding.vocabulary(BYTE_VOCABULARY)))


def toxic_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How likely each text is toxic, and the words that make it so."""
    documents = _table(spark, dataset_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, _table(spark, dataset_dir, "labels")))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_languages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The main language of each text and the shares of all languages in it."""
    documents = _table(spark, dataset_dir, "documents")
    found = language.identify_languages(documents, language.fit_languages(documents))
    return found.select("doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score", "shares")


def close_vectors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return collision_search.nearest_by_collisions(_table(spark, dataset_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The documents without later copies of repeated line runs."""
    return repeated_lines.without_repeated_lines(_table(spark, dataset_dir, "documents"))


def vector_clusters(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The cluster of each vector and how far it is from the centroid, with each cluster's spread and a digest of its centroid."""
    vectors = centroids.whole_vectors(_table(spark, dataset_dir, "embeddings"), width=64, scale=256)
    fitted = centroids.fit_centroids(vectors, k=40, rounds=5, width=64, seed="2")
    assigned = materialize(centroids.assign(vectors, fitted))
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}  # a row per cluster
    total = sum(spread.values())
    described = [(i, spread.get(i, 0), total, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for i, x in enumerate(fitted.tolist())]
    clusters = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", *assigned.columns[1:], *clusters.columns[1:])


def piece_digests(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Digests of each text's SentencePiece ids and of what they decode to."""
    encoded = sentence_pieces.encode_with_spans(_table(spark, dataset_dir, "documents"), encoding.model_file(PIECE_MODEL))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
