"""Quality scores of documents, learnt from trusted good ones and unlabelled text.

No negative examples are needed.  With the share of good documents in
unlabelled text, the class prior, the risk on bad ones is what the unlabelled
text has beyond that share of good ones.  This difference is kept from
falling below zero, where a flexible model would otherwise drive it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import bytes_of, mixed, per_text, slices, words_of
from fleetlens.session import shared_dir
from fleetlens.sources.tables import read_table

# The classifier is fitted on up to so many trusted and so many unlabelled documents.
SAMPLE_DOCS = 20_000
STEPS = 800
LEARNING_RATE = 0.03
WEIGHT_PENALTY = 1e-3

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_PROSE_MARK = np.isin(np.arange(256), list(b".,;:'\"?()-"))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_OTHER_MARK = ~(_LETTER | _DIGIT | _PROSE_MARK | _SPACE)


def quality_features(texts: pa.StringArray) -> np.ndarray:
    """A row of figures on the form of each text: characters, words and repetition."""
    data, bounds = bytes_of(texts)
    words = words_of(texts, lower=True)
    hashes, owner, count = words.hashes(), words.text_of(), np.diff(words.first)
    each = np.maximum(count, 1)
    inked = np.maximum(per_text(~_SPACE[data], bounds), 1)
    letters = np.append(0, np.cumsum(_LETTER[data] | _DIGIT[data]))
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))[:len(hashes)]
    pairs = mixed(hashes[:-1] + mixed(hashes[1:])) + owner[1:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    within = owner[1:] == owner[:-1]
    _, new = np.unique(pairs[within], return_index=True)
    distinct = np.bincount(owner[1:][within][new], minlength=len(texts))
    return np.column_stack([
        np.log1p(count),
        per_text(_UPPER[data], bounds) / inked,
        per_text(_DIGIT[data], bounds) / inked,
        per_text(_PROSE_MARK[data], bounds) / inked,
        per_text(_OTHER_MARK[data], bounds) / inked,
        per_text(letters[words.ends] == letters[words.starts], words.first) / each,
        per_text(_OTHER_MARK[data[words.ends - 1]], words.first) / each,
        per_text(same, words.first) / each,
        (np.maximum(count - 1, 1) - distinct) / np.maximum(count - 1, 1),
        np.log1p(inked / each),
        per_text(data == 10, bounds) / each])


class QualityModel:
    """A logistic model of a text's figures and how far they are from a good text's."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray):
        self.middle = np.median(good, axis=0)
        self.scale = np.maximum(good.std(axis=0), 1e-3)
        good, unlabelled = self.inputs(good), self.inputs(unlabelled)
        # Half for each side shows which documents look least like trusted ones.
        self.weights = self.fitted(good, unlabelled, None)
        self.prior = class_prior(good @ self.weights, unlabelled @ self.weights)
        self.weights = self.fitted(good, unlabelled, self.prior)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        far = np.clip((features - self.middle) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(far)), far, np.abs(far)])

    def fitted(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
        """Weights of least non-negative risk; without a prior, of good against unlabelled."""
        weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
        for step in range(1, STEPS + 1):
            good_scores, other_scores = sigmoid(good @ weights), sigmoid(unlabelled @ weights)
            as_good = good.T @ (good_scores - 1) / len(good)  # gradients of the logistic losses
            other_as_bad = unlabelled.T @ other_scores / len(unlabelled)
            if prior is None:
                slope = as_good + other_as_bad
            else:
                good_as_bad = good.T @ good_scores / len(good)
                bad_risk = (-np.log1p(-np.minimum(other_scores, 1 - 1e-12)).mean()
                            + prior * np.log1p(-np.minimum(good_scores, 1 - 1e-12)).mean())
                slope = prior * as_good + other_as_bad - prior * good_as_bad if bad_risk >= 0 else \
                    prior * good_as_bad - other_as_bad
            slope = slope + WEIGHT_PENALTY * np.append(0, weights[1:])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights = weights - LEARNING_RATE * (mean / (1 - 0.9**step)) / (
                np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.inputs(features) @ self.weights)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The largest share of good documents that unlabelled scores leave room for.

    Above any score, unlabelled text has at least the prior times the share
    that good text has there; the tightest such bound is taken, with a margin
    for the sample's size.
    """
    cuts = np.quantile(good, np.linspace(0, 0.95, 96))
    good_above = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    other_above = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    margin = 1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled))
    return float(np.clip(((other_above + margin) / good_above).min() - margin, 0.01, 0.99))


def quality_scores(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """Score every document from 0 to 1 by how likely its quality is good.

    ``labels`` has doc_id and quality; only rows with quality 1 are used, and
    only where ``may_learn``, a condition on doc_id, holds.  Returns doc_id
    and score.  A null text is scored as an empty one; other columns never
    count.  Without any trusted document or text to learn from, all scores
    are 0.5.
    """
    shared_dir(docs.sparkSession)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                rows = quality_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
                     .cast(pa.list_(pa.float64()))], ["doc_id", "features"])

    described_docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        described, "doc_id long, features array<double>").checkpoint()
    trusted = labels.filter("quality = 1").select("doc_id").distinct()

    def sample(rows: DataFrame) -> np.ndarray:
        some = rows.filter(may_learn).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).select("features")
        return np.array([r[0] for r in some.collect()])

    good, unlabelled = sample(described_docs.join(trusted, "doc_id", "left_semi")), sample(described_docs)
    if not len(good):
        return described_docs.select("doc_id", F.lit(0.5).alias("score"))
    model = QualityModel(good, unlabelled)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(rows))], ["doc_id", "score"])

    return described_docs.mapInArrow(scored, "doc_id long, score double")


def fold(parts: int) -> Column:
    """A document's part in a split of all ids, by the checksum of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out."""
    held_out = fold(3) == 1
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
