"""Sampling documents so that sources, languages and topics reach wanted shares.

Iterative proportional fitting finds a weight for each combination of
source, language and topic: it scales them to the wanted shares of one
attribute after the other until all fit.  A weight is the product of a factor
for each of its three values, and these factors are small tables of their own, so
there may be any number of sources and languages.  A document is then kept with
its combination's weight as probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

# Wanted shares are the present ones to this power, which lifts small groups.
EVENNESS = 0.9
PASSES = 60  # at most
NEAR_ENOUGH = 1e-5  # relative change of all factors in the last pass
# A text's topic is the first whose pattern it has.
TOPICS = {
    "law": r"(?i)\b(licen[cs]e|licensed|copyright|all rights reserved)\b",
    "software": r"(?i)\b(token|password|api[_ -]?key|secret)\b",
    "contacts": r"[\w.]@[\w.]|\+\d[ \d()-]{7}",
}
ATTRIBUTES = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """The first topic of TOPICS that a text matches, or ``general``."""
    cases = reduce(lambda done, topic: (F.when if done is None else done.when)(text.rlike(topic[1]), topic[0]),
                   TOPICS.items(), None)
    return F.coalesce(cases, F.lit("general"))


def wanted_shares(cells: DataFrame, name: str, wanted: dict[str, float] | None) -> DataFrame:
    """Each value of an attribute with its wanted share of all tokens, and a first factor of 1."""
    sizes = cells.groupBy(name).agg(F.sum("tokens").alias("size"))
    if wanted:
        rows = cells.sparkSession.createDataFrame([(value, float(share)) for value, share in wanted.items()], f"{name} string, share double")
        sizes = sizes.join(rows, name, "left").select(name, F.coalesce("share", F.lit(0.0)).alias("share"))
    else:
        sizes = sizes.select(name, F.pow("size", F.lit(EVENNESS)).alias("share"))
    total = sizes.agg(F.sum("share")).first()[0]
    return materialize(sizes.select(name, (F.col("share") / F.lit(total or 1.0)).alias("share"), F.lit(1.0).alias(f"{name}_factor")), "factors")


def weighted(cells: DataFrame, factors: dict[str, DataFrame], names: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Add the product of the factors of some attributes as ``weight``."""
    for name in names:
        cells = cells.join(factors[name].drop("share"), name)
    return cells.withColumn("weight", reduce(Column.__mul__, (F.col(f"{name}_factor") for name in names)))


def raked(cells: DataFrame, wanted: dict[str, dict[str, float]]) -> DataFrame:
    """Weights with which the cells' tokens have the wanted shares of every attribute.

    The largest weight is 1.  Shares that no weights can reach are approached.
    """
    factors = {name: wanted_shares(cells, name, wanted.get(name)) for name in ATTRIBUTES}
    for _ in range(PASSES):
        changes = []
        for name in ATTRIBUTES:
            others = tuple(other for other in ATTRIBUTES if other != name)
            present = weighted(cells, factors, others).groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("present"))
            before, seen = F.col(f"{name}_factor"), Observation()
            factor = F.when(F.col("present") > 0, F.col("share") / F.col("present")).otherwise(0.0)
            change = F.when(before > 0, F.abs(factor / before - 1)).otherwise(0.0)
            moved = (factors[name].join(present, name).select(name, "share", factor.alias("factor"), change.alias("change"))
                     .observe(seen, F.max("change").alias("most")))
            factors[name] = materialize(moved.select(name, "share", F.col("factor").alias(f"{name}_factor")), "factors")
            changes.append(seen.get["most"] or 0.0)
        if max(changes) < NEAR_ENOUGH:
            break
    weights = weighted(cells, factors).select(*ATTRIBUTES, "weight")
    most = weights.agg(F.max("weight")).first()[0]
    return weights.withColumn("weight", F.col("weight") / F.lit(most or 1.0))


def sampling_probabilities(docs: DataFrame, wanted: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Describe each document and give the probability with which to keep it.

    ``wanted`` has shares of tokens by value for source, lang or topic; values
    that it leaves out have none.  An attribute without any gets its present
    shares, evened out.  Returns doc_id, source, lang, topic, tokens (words),
    probability and kept.  The draw depends on doc_id alone, so a repeated task
    draws alike, and repeated rows stay or go together.  A null source or lang
    counts as an empty one, and a null text has no tokens.
    """
    text = F.coalesce("text", F.lit(""))
    described = materialize(
        docs.select("doc_id", *(F.coalesce(name, F.lit("")).alias(name) for name in ATTRIBUTES[:2]), topic_of(text).alias("topic"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens")), "described")
    cells = materialize(described.groupBy(*ATTRIBUTES).agg(F.greatest(F.sum("tokens"), F.lit(1)).cast("double").alias("tokens")), "cells")
    chances = materialize(raked(cells, wanted or {}), "weights")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    return described.join(chances, list(ATTRIBUTES)).select(
        "doc_id", *ATTRIBUTES, "tokens", F.col("weight").alias("probability"), (draw < F.col("weight")).alias("kept"))


def documents_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability in a mix with evened sources, languages and topics."""
    return sampling_probabilities(read_table(spark, data_dir, "documents"))
