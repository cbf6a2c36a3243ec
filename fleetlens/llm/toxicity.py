"""Toxicity scores from gradient-boosted trees over a few figures of each text.

The figures say how densely a text uses words of abuse, how often they stand
near a second person, and how much it shouts, punctuates or disguises words.
Besides fixed lists there are words learnt from labelled documents, which tell
abuse in any language.
The trees' margins are turned into probabilities by isotonic regression on
labelled documents that the trees haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.quality import fold
from fleetlens.llm.words import Words, bytes_of, per_text, slices, split_words, words_of
from fleetlens.session import shared_dir
from fleetlens.sources.tables import read_table

# The trees and the calibration are fitted on up to so many labelled documents.
SAMPLE_DOCS = 20_000
TREES = 20
DEPTH = 3
# A word of abuse this many words from a second person is aimed at someone.
NEAR_WORDS = 4
# A learnt word is in so many toxic documents at least, and in so many times the share of clean ones.
LEARNT_DOCS = 3
LEARNT_RATIO = 10
# Buckets of labelled documents, known to all tasks as a coarse filter.
ID_BUCKETS = 1 << 18

# Words of contempt for a person, for things and people alike, and of threat or hate.
INSULTS = """idiot idiots moron morons loser losers clown clowns imbecile cretin dumbass jackass scumbag
freak creep coward pig rat parasite idiota imbécil estúpido payaso crétin connard abruti salaud
idiotin trottel arschloch versager depp"""
CONTEMPT = """stupid pathetic worthless disgusting trash garbage scum filth filthy vile dumb ugly useless
ridiculous crap shit bullshit fuck fucking damn bitch bastard asshole basura mierda asqueroso ordure merde
dégoûtant dreck scheiße widerlich"""
THREATS = "kill die hurt destroy hate rot burn punch choke stab despise odio muere crève haine hasse stirb"
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta vous votre
tú ti tuyo usted ustedes vosotros"""

# Signs that stand for letters in disguised words.
_DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_UNMASKED = _PLAIN.copy()
for _sign, _letter in _DISGUISES.items():
    _UNMASKED[ord(_sign)] = ord(_letter)
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = np.isin(_PLAIN, np.arange(97, 123)) | (np.arange(256) >= 128)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOUD = np.isin(np.arange(256), list(b"!?"))


def _known(text: str) -> np.ndarray:
    return np.sort(words_of(pa.array([text])).hashes())


_LEXICONS = [_known(INSULTS), _known(CONTEMPT), _known(THREATS)]
_PERSONS = _known(SECOND_PERSON)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def letters_only(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    """Words of the texts without any other signs, each byte read as ``letters`` has it."""
    read = letters[data]
    kept = _LETTER[read] | _SPACE[data]
    return split_words(read[kept], np.append(0, np.cumsum(kept))[bounds])


def learnt_words(docs: DataFrame, known: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that are far more common in toxic documents than in clean ones.

    ``known`` has doc_id and label, 1 for toxic and 0 for clean.
    """
    toxic, total = docs.select("doc_id").join(known, "doc_id").agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == total:
        return np.empty(0, np.uint64)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    texts = (docs.withColumn("bucket", bucket)
             .join(F.broadcast(known.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi")
             .join(known, "doc_id").select("text", "label"))

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                words = letters_only(*bytes_of(part.column("text")), _PLAIN)
                found, code = np.unique(words.hashes(), return_inverse=True)
                word, text = np.divmod(np.unique(code * len(part) + words.text_of()), len(part))
                labels = part.column("label").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(word, labels[text], len(found)).astype(float)),
                     pa.array(np.bincount(word, minlength=len(found)))], ["word", "toxic", "docs"])

    clean_share = (F.col("docs") - F.col("toxic") + 1) / (total - toxic)
    words = (texts.mapInArrow(tallied, "word long, toxic double, docs long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
             .filter((F.col("toxic") >= LEARNT_DOCS) & (F.col("toxic") / toxic >= LEARNT_RATIO * clean_share)))
    return np.sort(np.array([row["word"] for row in words.select("word").toLocalIterator()], np.int64).view(np.uint64))


def toxicity_features(texts: pa.StringArray, learnt: np.ndarray = np.empty(0, np.uint64)) -> np.ndarray:
    """A row of figures for each text, see ``FIGURES``; ``learnt`` are hashes from ``learnt_words``."""
    data, bounds = bytes_of(texts)
    plain = letters_only(data, bounds, _PLAIN)
    hashes, each = plain.hashes(), np.maximum(np.diff(plain.first), 1)
    hits = [_among(hashes, lexicon) for lexicon in _LEXICONS]
    abusive = hits[0] | hits[1] | hits[2]
    persons = np.append(0, np.cumsum(_among(hashes, _PERSONS)))
    owner = plain.text_of()

    def aimed(words: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(words)
        low = np.maximum(at - NEAR_WORDS, plain.first[owner[at]])
        high = np.minimum(at + NEAR_WORDS + 1, plain.first[owner[at] + 1])
        near = np.zeros(len(hashes), bool)
        near[at[persons[high] > persons[low]]] = True
        return near

    marked = _among(hashes, learnt)
    unmasked = letters_only(data, bounds, _UNMASKED)
    disguised = sum(per_text(_among(unmasked.hashes(), lexicon), unmasked.first) for lexicon in _LEXICONS)
    open_hits = sum(per_text(hit, plain.first) for hit in hits)
    inked = np.maximum(per_text(~_SPACE[data], bounds), 1)
    return np.column_stack([
        *(per_text(hit, plain.first) / each for hit in hits),
        np.log1p(open_hits),
        per_text(aimed(abusive), plain.first) / each,
        np.maximum(disguised - open_hits, 0) / each,
        per_text(_UPPER[data], bounds) / inked,
        per_text(_LOUD[data], bounds) / inked,
        per_text(~(_LETTER[data] | _SPACE[data]), bounds) / inked,
        np.log1p(each),
        per_text(marked, plain.first) / each,
        per_text(aimed(marked), plain.first) / each]).astype(np.float64)


FIGURES = ("insults", "contempt", "threats", "abuse_count", "aimed_abuse", "disguised_abuse",
           "capitals", "loud_marks", "other_signs", "length", "learnt_abuse", "aimed_learnt_abuse")


def toxicity_scores(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """Score every document from 0 to 1 by how likely it is toxic.

    ``labels`` has doc_id and toxic, 0 or 1; it is read only where
    ``may_learn``, a condition on doc_id, holds.  Returns doc_id and score.
    A null text is scored as an empty one; null labels and other columns
    never count.  Where the labels to learn from are of one kind, every score
    is their share of toxic documents, and 0 without any.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = (labels.filter("toxic is not null").filter(may_learn)
             .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")))
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0
    learnt = docs.sparkSession.sparkContext.broadcast(learnt_words(docs, known.filter(~held_back)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                rows = toxicity_features(part.column("text"), learnt.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
                     .cast(pa.list_(pa.float64()))], ["doc_id", "figures"])

    figures = docs.mapInArrow(described, "doc_id long, figures array<double>").checkpoint()
    figures = figures.withColumn("features", array_to_vector("figures"))
    sample = (figures.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(SAMPLE_DOCS).select("doc_id", "features", "label").checkpoint())
    kinds = sample.groupBy(held_back).agg(F.countDistinct("label").alias("kinds")).filter("kinds = 2").count()
    if kinds < 2:
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return figures.select("doc_id", F.lit(share).alias("score"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(sample.filter(~held_back))
    margin = vector_to_array("rawPrediction")[1]
    curve = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        trees.transform(sample.filter(held_back)).select("label", margin.alias("margin")))
    return curve.transform(trees.transform(figures).select("doc_id", margin.alias("margin"))).select("doc_id", "score")


def documents_by_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out."""
    held_out = fold(4) == 2
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
