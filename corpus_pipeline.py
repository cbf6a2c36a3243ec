"""From raw documents to token ids: the corpus operators applied in turn.

Each stage takes the documents that the one before has left and returns them
in the same columns; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.jaccard_join import similar_groups
from fleetlens.llm.mixing import sampling_probabilities
from fleetlens.llm.pieces import MODEL_FILE, encode_documents
from fleetlens.llm.quality import quality_scores
from fleetlens.llm.relative_lz import remove_repeated_passages
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_QUALITY = 0.5


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones; a null id always stays."""
    return docs.select(*COLUMNS).join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below LEAST_QUALITY."""
    scores = quality_scores(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return without(docs, scores.filter(F.col("score") < LEAST_QUALITY))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of similar documents, and one row for each id and text."""
    kept = without(docs, similar_groups(docs).filter("component_id != doc_id"))
    # Rows without an id all stay.
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("unnamed", unnamed).dropDuplicates(["doc_id", "text", "unnamed"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs, others=("lang", "source"))
    return (cut.filter("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS))


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their wanted shares."""
    return without(docs, sampling_probabilities(docs).filter("not kept"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their spans in its text and the text decoded from them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("mixing to target weights", sample_mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Every stage's result stays as a table in the shared folder, so later
    stages never repeat earlier ones, also when executors are lost.
    """
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"corpus-stage-{number}")
    return docs
