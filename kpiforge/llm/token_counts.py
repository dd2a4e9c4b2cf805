"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.encoding import encoded_texts
from kpiforge.session import materialize

#: Lengths are summed in runs of so many, so that no task sees all of them.
RUN = 1024


def document_lengths(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Number of tokens of every whole text: doc_id, n_tokens.  A null text has none."""
    return encoded_texts(documents, tokenizer_json).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, each an answer for a context limit of that many tokens.

    documents: texts of just this length; documents_over: longer ones, which the limit cuts;
    tokens_within: tokens that remain if every text is cut at the limit; share_within: share of
    texts that the limit leaves whole, so the q-quantile of the length is the first row with
    share_within >= q.  Rows with a null length are left out; an empty table gives no rows.
    """
    # read twice below: without the checkpoint every text would be encoded twice
    counts = materialize(lengths.filter(F.col("n_tokens").isNotNull()).groupBy("n_tokens").agg(F.count("*").alias("documents")))
    counts = counts.withColumn("run", F.floor(F.col("n_tokens") / RUN))
    runs = counts.groupBy("run").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    # one row for every RUN lengths: a few thousand even for texts of millions of tokens
    after = Window.orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0)
    runs = runs.select("run", F.coalesce(F.sum("n").over(after), zero).alias("n_after"), F.sum("n").over(everything).alias("n_all"),
                       F.coalesce(F.sum("t").over(after), zero).alias("t_after"), F.sum("t").over(everything).alias("t_all"))
    longer = Window.partitionBy("run").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("n_after") + F.coalesce(F.sum("documents").over(longer), zero)
    over_tokens = F.col("t_after") + F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(longer), zero)
    return counts.join(runs, "run").select(
        "n_tokens", "documents", over.alias("documents_over"),
        (F.col("t_all") - over_tokens + over * F.col("n_tokens")).alias("tokens_within"),
        ((F.col("n_all") - over) / F.col("n_all")).alias("share_within"))


def quantile(histogram: DataFrame, q: float) -> int | None:
    """The smallest length that at least a share ``q`` of the texts does not exceed."""
    row = histogram.filter(F.col("share_within") >= q).agg(F.min("n_tokens")).first()
    return row[0]


def tokens_at_limit(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain if every text is cut at ``limit``, which need not be a length that occurs."""
    whole, cut = F.col("n_tokens") <= limit, F.col("n_tokens") > limit
    row = histogram.agg(F.coalesce(F.sum(F.when(whole, F.col("documents") * F.col("n_tokens"))), F.lit(0))
                        + limit * F.coalesce(F.sum(F.when(cut, F.col("documents"))), F.lit(0))).first()
    return row[0]
