"""Log-probabilities of texts under a bigram model kept in a log-frequency Bloom filter.

The filter holds each word pair under as many keys as its count has levels,
a level for every half power of two.  Probing one level after the other
until one is missing gives the count back, rounded down.  A pair's discounted
count is interpolated with the add-one-tenth estimate of the word alone.

A pair or word of a fixed small share of all tokens is in the filter or in
the table of frequent words, so both have a bounded size for any corpus.
The logarithm of a text's probability is a sum of one figure for each word and
one for each repeated pair; those of all other words and pairs are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.quality import fold
from fleetlens.llm.words import Words, list_column, mixed, per_text, slices, words_of
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

ADDED = 0.1  # to each word's count
DISCOUNT = 0.75  # from each pair's count
# Shares of all tokens from which a word is frequent and a pair of such words is in the filter.
FREQUENT_WORD = 2e-7
KEPT_PAIR = 1e-8
NUMBER_BITS = 23  # enough for the number of any frequent word
LEVELS_PER_DOUBLING = 2
BITS_PER_KEY = 12
PROBES = 4
SEGMENT_BITS = 1 << 20
LEADING_BITS = 19  # of a hash, by which frequent words are found
SCORED_BYTES = 1_000_000  # of text at a time, whose figures fit a processor's cache
_PROBED = np.uint64((1 << 40) - 1)  # bits of a key that tell its places in a segment
_END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text


def tokens_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end, and the bounds of the texts."""
    words: Words = words_of(texts, lower=True)
    bounds = words.first + np.arange(len(words.first))
    tokens = np.full(bounds[-1], _END, np.uint64)
    tokens[np.arange(len(words.starts)) + words.text_of()] = words.hashes()
    return tokens, bounds


def level_of(counts: np.ndarray) -> np.ndarray:
    """Levels that a count of 1 or more fills."""
    return (np.log2(counts) * LEVELS_PER_DOUBLING + 1e-9).astype(np.int64) + 1


def count_at(levels: np.ndarray) -> np.ndarray:
    """The smallest count that fills so many levels; 0 for none."""
    return np.where(levels > 0, np.ceil(2 ** ((levels - 1) / LEVELS_PER_DOUBLING) - 1e-9), 0)


def filter_key(pairs: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return mixed(pairs.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.asarray(level, np.uint64))


def probe_bits(keys: np.ndarray, probe: int) -> np.ndarray:
    """The bit of its segment that a key sets or tests in one of its probes."""
    step = keys >> np.uint64(20) & np.uint64(SEGMENT_BITS - 1) | np.uint64(1)
    return ((keys + np.uint64(probe) * step) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(segments)).astype(np.int64)


@dataclass
class PairModel:
    """What a task needs to score texts: frequent words and the filter of pairs."""

    tokens: int  # all training tokens
    distinct: int
    words: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray
    left: np.ndarray  # probability that each of them leaves to the estimate without context
    bits: np.ndarray  # of the filter, in segments
    whole: bool = True  # whether it has all repeated pairs of frequent words

    def __post_init__(self) -> None:
        # The first word from each value of the leading bits on.
        self.starts = np.searchsorted(self.words, np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS))

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their counts."""
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Number of each frequent word, -1 for other tokens."""
        at = self.starts[tokens >> np.uint64(64 - LEADING_BITS)]
        words = np.append(self.words, np.uint64(2**64 - 1))
        going = np.flatnonzero(words[at] < tokens)
        while len(going):
            at[going] += 1
            going = going[words[at[going]] < tokens[going]]
        return np.where((words[at] == tokens) & (at < len(self.words)), at, -1)

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of pairs, from membership probes level by level."""
        levels = np.zeros(len(pairs), np.int64)
        segments = len(self.bits) * 8 // SEGMENT_BITS
        going = np.arange(len(pairs) if segments else 0)
        while len(going):
            keys = filter_key(pairs[going], levels[going] + 1)
            base = segment_of(keys, segments) * SEGMENT_BITS
            for probe in range(PROBES):
                bit = base + probe_bits(keys, probe)
                hit = (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                going, keys, base = going[hit], keys[hit], base[hit]
            levels[going] += 1
        return count_at(levels)


def inner_tokens(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of all tokens with another one before them in their text."""
    inner = np.ones(len(tokens), bool)
    inner[bounds[:-1]] = False
    return np.flatnonzero(inner)


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _tally(values: np.ndarray, name: str) -> pa.RecordBatch:
    found, counts = np.unique(values, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], [name, "count"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        yield _tally(np.concatenate([tokens_of(texts.slice(a, b - a))[0] for a, b in slices(texts)]), "word")


def _filter(pairs: DataFrame) -> np.ndarray:
    """The Bloom filter of (pair, count) rows, built segment by segment in tasks."""
    level = F.floor(F.log2("count") * LEVELS_PER_DOUBLING + 1e-9) + 1
    keys = pairs.agg(F.sum(level)).first()[0] or 0
    segments = -(-keys * BITS_PER_KEY // SEGMENT_BITS)
    if not segments:
        return np.empty(0, np.uint8)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = level_of(batch.column("count").to_numpy())
            nth = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
            key = filter_key(np.repeat(batch.column("pair").to_numpy(), levels), nth)
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment_of(key, segments)), pa.array((key & _PROBED).view(np.int64))], ["segment", "key"])

    def built(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        bits = np.zeros(SEGMENT_BITS, np.uint8)
        for probe in range(PROBES):
            bits[probe_bits(keys, probe)] = 1
        return pa.table({"segment": table.column("segment")[:1],
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros(segments * SEGMENT_BITS // 8, np.uint8)
    for row in (pairs.mapInArrow(keyed, "segment long, key long").groupBy("segment")
                .applyInArrow(built, "segment long, bits binary").toLocalIterator()):
        at = row["segment"] * SEGMENT_BITS // 8
        out[at:at + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def _pair_counts(shared):
    """Counts each pair of words; two frequent words go by their numbers, which take little room."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: PairModel = shared.value
        for batch in batches:
            for start, end in slices(batch.column("text")):
                tokens, bounds = tokens_of(batch.column("text").slice(start, end - start))
                own, at = model.find(tokens), inner_tokens(tokens, bounds)
                both = (own[at] >= 0) & (own[at - 1] >= 0)
                numbers, counts = np.unique(own[at - 1][both] << NUMBER_BITS | own[at][both], return_counts=True)
                at = at[~both]
                at = at[np.lexsort((tokens[at], tokens[at - 1]))]
                context, word = tokens[at - 1], tokens[at]
                first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))[:len(at)])
                none = np.zeros(len(numbers), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(none, context[first].view(np.int64))), pa.array(np.append(none, word[first].view(np.int64))),
                     pa.array(np.append(numbers, np.full(len(first), -1))),
                     pa.array(np.append(counts, np.diff(np.append(first, len(at)))))], ["context", "word", "numbers", "count"])

    return counted


def _keyed_pairs(shared):
    """Gives pairs of numbers their words back, and each pair its key."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: PairModel = shared.value
        for batch in batches:
            context, word = (batch.column(name).to_numpy().view(np.uint64).copy() for name in ("context", "word"))
            numbers = batch.column("numbers").to_numpy()
            both = numbers >= 0
            context[both] = model.words[numbers[both] >> NUMBER_BITS]
            word[both] = model.words[numbers[both] & (1 << NUMBER_BITS) - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(context.view(np.int64)), pa.array(word.view(np.int64)), pa.array(pair_key(context, word).view(np.int64)),
                 pa.array(both), batch.column("count")], ["context", "word", "pair", "frequent", "count"])

    return keyed


def _with_word(pairs: DataFrame, side: str, words: DataFrame) -> DataFrame:
    """Pairs with the count and share of the word on one side.

    Frequent words, of which there are 1 / FREQUENT_WORD at most, are broadcast,
    so that their many pairs don't meet in one task.
    """
    words = words.select(F.col("word").alias(side), "frequent_word", F.col("count").alias(f"{side}_count"), F.col("left").alias(f"{side}_left"))
    frequent, rare = (words.filter(F.col("frequent_word") == kind).drop("frequent_word") for kind in (True, False))
    return (pairs.join(F.broadcast(frequent), side)
            .unionByName(pairs.join(F.broadcast(frequent.select(side)), side, "left_anti").join(rare, side)))


def fit_pairs(docs: DataFrame) -> tuple[PairModel, DataFrame]:
    """The model of the documents' word pairs, and what it doesn't hold.

    The second is a table of keys, of words that are not frequent and of repeated
    pairs that are not in the filter.  ``alone`` and ``chance`` are what each
    occurrence adds to the logarithms of the two probabilities of a text.
    """
    spark = docs.sparkSession
    words = materialize(docs.select("text").mapInArrow(_word_counts, "word long, count long")
                        .groupBy("word").agg(F.sum("count").alias("count")), "words")
    total = words.agg(F.sum("count"), F.count("*")).first()
    tokens, distinct = total[0] or 0, total[1]
    is_frequent = F.col("count") >= max(2, FREQUENT_WORD * tokens)
    frequent = words.filter(is_frequent).toArrow()  # 1 / FREQUENT_WORD rows at most
    known, counts = frequent["word"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    order = np.argsort(known)
    known, counts = known[order], counts[order]
    model = PairModel(tokens, distinct, known, counts, np.ones(len(known)), np.empty(0, np.uint8), KEPT_PAIR * tokens <= 2)
    shared = spark.sparkContext.broadcast(model)
    pairs = materialize(
        docs.select("text").mapInArrow(_pair_counts(shared), "context long, word long, numbers long, count long")
        .groupBy("context", "word", "numbers").agg(F.sum("count").alias("count")).filter("count >= 2")
        .mapInArrow(_keyed_pairs(shared), "context long, word long, pair long, frequent boolean, count long"), "pairs")
    # What the pairs of a context take, by the rounded counts that the filter gives back.
    level = F.floor(F.log2("count") * LEVELS_PER_DOUBLING + 1e-9)
    taken = F.ceil(F.pow(F.lit(2.0), level / LEVELS_PER_DOUBLING) - 1e-9) - DISCOUNT
    by_context = pairs.groupBy(F.col("context").alias("word")).agg(F.sum(taken).alias("taken"))
    words = words.join(by_context, "word", "left").select(
        "word", "count", (1 - F.coalesce("taken", F.lit(0.0)) / F.col("count")).alias("left"), is_frequent.alias("frequent_word"))
    left = words.filter("frequent_word").select("word", "left").toArrow()
    model.left[np.searchsorted(known, left["word"].to_numpy().view(np.uint64))] = left["left"].to_numpy()
    in_filter = F.col("frequent") & (F.col("count") >= KEPT_PAIR * tokens)
    model.bits = _filter(pairs.filter(in_filter).select("pair", "count"))

    def alone(count: str) -> Column:
        return (F.col(count) + ADDED) / (tokens + ADDED * (distinct + 1))

    others = pairs.filter(~in_filter).select("context", "word", "pair", taken.alias("taken"))
    others = _with_word(_with_word(others, "context", words), "word", words)
    added = F.col("taken") / F.col("context_count") / (alone("word_count") * F.col("context_left"))
    return model, (
        words.filter("not frequent_word").select(
            F.col("word").alias("key"), F.log10(alone("count")).alias("alone"), F.log10(alone("count") * F.col("left")).alias("chance"))
        .union(others.select("pair", F.lit(None).cast("double"), F.log10(1 + added))))


def _scored(shared):
    """Scores texts by the model, and lists the keys of words and pairs that it doesn't hold."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: PairModel = shared.value
        log_alone = np.log10(model.alone(model.counts))
        log_chance = log_alone + np.log10(model.left)
        for batch in batches:
            for start, end in slices(batch.column("text"), SCORED_BYTES):
                part = batch.slice(start, end - start)
                tokens, bounds = tokens_of(part.column("text"))
                own, at = model.find(tokens), inner_tokens(tokens, bounds)
                frequent = own >= 0
                alone, chance = np.zeros(len(tokens)), np.zeros(len(tokens))
                # Each word is the context of one token, so what it leaves to that token counts here.
                alone[frequent], chance[frequent] = log_alone[own[frequent]], log_chance[own[frequent]]
                pairs = pair_key(tokens[at - 1], tokens[at])
                both = frequent[at] & frequent[at - 1]
                counts = np.zeros(len(at))
                counts[both] = model.pair_counts(pairs[both])
                found = counts >= 2
                word, context = own[at[found]], own[at[found] - 1]
                without = model.alone(model.counts[word]) * model.left[context]
                chance[at[found]] += np.log10(1 + (counts[found] - DISCOUNT) / model.counts[context] / without)
                asked = ~found & ~(both & model.whole)
                places = np.append(np.flatnonzero(~frequent), at[asked])
                order = np.argsort(places, kind="stable")
                cuts = np.searchsorted(places[order], bounds[1:-1])
                keys = np.append(tokens[~frequent], pairs[asked])[order].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(per_text(frequent, bounds)),
                     pa.array(per_text(alone, bounds)), pa.array(per_text(chance, bounds)),
                     list_column(np.split(keys, cuts), np.int64)], ["doc_id", "n_tokens", "frequent", "alone", "chance", "keys"])

    return scored


def text_scores(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every text by a bigram model of the documents for which ``learns`` holds.

    Returns doc_id, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (log10 probability by single words) and score (by the model).
    Words are lower-cased; every text has its end as a last token.  A null or
    empty text is only that.  Without training text, known words are 0 and
    both scores rest on the added counts.  Repeated rows are each scored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(True)).alias("learns"))
    model, others = fit_pairs(docs.filter("learns"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    parts = materialize(
        docs.select("doc_id", "text")
        .mapInArrow(_scored(shared), "doc_id long, n_tokens long, frequent long, alone double, chance double, keys array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    found = (parts.select("row", F.explode("keys").alias("key")).join(others, "key").groupBy("row")
             .agg(F.count("alone").alias("more_known"), F.sum("alone").alias("more_alone"), F.sum("chance").alias("more_chance")))
    known = F.col("frequent") + F.coalesce("more_known", F.lit(0))
    unknown = (F.col("n_tokens") - known) * math.log10(model.alone(0))
    return parts.drop("keys").join(found, "row", "left").select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("alone") + F.coalesce("more_alone", F.lit(0.0)) + unknown).alias("base_score"),
        (F.col("chance") + F.coalesce("more_chance", F.lit(0.0)) + unknown).alias("score"))


def documents_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents is held out."""
    held_out = fold(10) == 0
    return text_scores(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
