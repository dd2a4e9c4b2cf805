"""Scorecards: how much each attribute value speaks for an outcome, learned with one aggregation.

The weight of a value is the logarithm of its odds against the overall odds, drawn towards 0 where
few rows back it.  A row's score turns the sum of its weights into a chance.  Everything rests on
counts, so the same training rows give the same scores however they are spread over a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.session import materialize

#: Rows that pull a value's odds towards the overall ones, and values that an attribute may have at most.
PRIOR_ROWS, MOST_VALUES = 20.0, 5000


def log_band(c: str | Column) -> Column:
    """Number of a band that widens with the value: two bands for each doubling."""
    return F.floor(2 * F.log2(F.greatest(c, F.lit(0)) + 1)).cast("string")


def fit_scorecard(rows: DataFrame, label: str, attributes: list[str]) -> DataFrame:
    """Weights of attribute values, from rows with a boolean ``label``: attribute, value, weight.

    NULL counts as a value.  The row without an attribute holds the overall log odds.  Of an
    attribute with very many values the MOST_VALUES most frequent ones are weighed; others count as 0.
    """
    cells = F.array(F.struct(F.lit("").alias("attribute"), F.lit("").alias("value")),
                    *[F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a).cast("string"), F.lit("")).alias("value")) for a in attributes])
    counts = rows.select(label, F.explode(cells).alias("cell")).groupBy("cell").agg(F.count_if(label).alias("hits"), F.count("*").alias("rows"))
    counts = materialize(counts.select("cell.*", "hits", "rows"))
    overall = counts.where("attribute = ''").select(((F.col("hits") + 1) / (F.col("rows") + 2)).alias("rate"))
    weighed = counts.join(F.broadcast(overall))  # one row
    hits, misses = F.col("hits") + PRIOR_ROWS * F.col("rate"), F.col("rows") - F.col("hits") + PRIOR_ROWS * (1 - F.col("rate"))
    odds = F.log(F.col("rate") / (1 - F.col("rate")))
    return materialize(weighed.select("attribute", "value", "rows", F.when(F.col("attribute") == "", odds).otherwise(F.log(hits / misses) - odds).alias("weight")))


def with_score(rows: DataFrame, card: DataFrame, attributes: list[str], name: str = "score") -> DataFrame:
    """Add the chance of the outcome, from 0 to 1; values that the card does not know weigh nothing."""
    total = F.lit(0.0)
    for i, attribute in enumerate(["", *attributes]):
        weights = card.where(F.col("attribute") == attribute).orderBy(F.desc("rows"), "value").limit(MOST_VALUES)
        weights = F.broadcast(weights.select(F.col("value").alias(f"_v{i}"), F.col("weight").alias(f"_w{i}")))
        value = F.coalesce(F.col(attribute).cast("string"), F.lit("")) if attribute else F.lit("")
        rows = rows.join(weights, value == F.col(f"_v{i}"), "left")
        total += F.coalesce(F.col(f"_w{i}"), F.lit(0.0))
    return rows.withColumn(name, 1 / (1 + F.exp(-total))).drop(*[f"_{x}{i}" for i in range(len(attributes) + 1) for x in "vw"])
