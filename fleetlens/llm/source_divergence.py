"""How the words of each source differ from those of the other sources in its language.

Identical texts are first collapsed to one with the number of copies in each
source, so that each is taken apart only once; its words then count as often
as it has copies.  The divergence of two sources sums over all words of the
language, but only words that both sources have are looked at in pairs:
the others follow from how many words a source has with each count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import list_column, mixed, slices, strings_of, words_of
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

LEAST_DOCS = 3  # of a language, for a word to count
MOST_TERMS = 200  # listed for each source
SCALE_STEPS = 3  # probabilities are whole numbers of 1/1000 to this power

_NO_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


@dataclass
class Groups:
    """All (language, source) groups by number, sorted, and what their kept words add up to.

    The result has a row for every two sources of a language, so this table is
    far smaller than the result.
    """

    names: list[tuple[str, str]]
    lang: np.ndarray  # number of each group's language
    bounds: np.ndarray  # language i has groups bounds[i] to bounds[i + 1]
    totals: np.ndarray | None = None  # words and distinct words: what counts are divided by
    lang_totals: np.ndarray | None = None
    distinct: np.ndarray | None = None  # kept words of each language

    @staticmethod
    def of(docs: DataFrame) -> Groups:
        names = sorted((tuple(row) for row in docs.select("lang", "source").distinct().toLocalIterator()),
                       key=lambda name: (name[0].encode(), name[1].encode()))
        langs = [lang for lang, _ in names]
        first = [i for i, lang in enumerate(langs) if i == 0 or lang != langs[i - 1]]
        bounds = np.array([*first, len(names)])
        return Groups(names, np.repeat(np.arange(len(first)), np.diff(bounds)), bounds)

    def count(self, terms: DataFrame) -> None:
        """Add up the kept words of each group and language."""
        self.distinct = np.zeros(len(self.bounds) - 1, np.int64)
        for row in terms.groupBy("lang").count().collect():
            self.distinct[row["lang"]] = row["count"]
        words = np.zeros(len(self.names), np.int64)
        each = terms.select(F.inline(F.arrays_zip("groups", "counts")))
        for row in each.groupBy("groups").agg(F.sum("counts").alias("words")).toLocalIterator():
            words[row["groups"]] = row["words"]
        of_lang = np.array([words[a:b].sum() for a, b in zip(self.bounds, self.bounds[1:])], np.int64)
        self.totals = np.maximum(words + self.distinct[self.lang], 1)
        self.lang_totals = np.maximum(of_lang + self.distinct, 1)


def chances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One more than the share of (count + 1) in the total in billionths, rounded down.

    The division goes in steps of a thousand, so that no number overflows.
    """
    whole, rest = np.divmod(np.asarray(counts, np.int64) + 1, totals)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text once per language, with ``copies``, how often each source has it.

    Texts are compared by two 64-bit hashes, so that only one row for each
    text is taken along, and copies never meet in one task.
    """
    keys = ["lang", "text_key", "text_check"]
    docs = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc"), "lang", "source", "text", F.xxhash64("text").alias("text_key"),
                       F.xxhash64(F.lit(1), "text").alias("text_check"))
    copies = (docs.groupBy(*keys, "source").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"))
              .groupBy(*keys).agg(F.collect_list(F.struct("source", "copies")).alias("copies"), F.min("doc").alias("doc")))
    return docs.drop("source").join(copies, [*keys, "doc"]).dropDuplicates([*keys, "doc"]).select("lang", "text", "copies")


def summed(keys: np.ndarray, *figures: np.ndarray) -> tuple[np.ndarray, ...]:
    """First row of each key, and the sums of figures over its rows."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)])
    return order[starts], *(np.add.reduceat(figure[order], starts) if len(starts) else figure for figure in figures)


def _term_counts(groups: Groups):
    """Turns distinct texts into (language, word, group) rows with occurrences and documents."""
    number = {name: i for i, name in enumerate(groups.names)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                words = words_of(part.column("text"), lower=True, gaps=_NO_LETTER)
                hashes, text = words.hashes(), words.text_of()
                # Occurrences of each word in each text.
                once = hashes + mixed(text.astype(np.uint64) + np.uint64(1))
                first, times = summed(once, np.ones(len(once), np.int64))
                lists = [[(number[lang, copy["source"]], copy["copies"]) for copy in copies] for lang, copies in
                         zip(part.column("lang").to_pylist(), part.column("copies").to_pylist())]
                sizes = np.array([len(copies) for copies in lists])
                flat = np.array([copy for copies in lists for copy in copies], np.int64).reshape(-1, 2)
                # A row for each source that has the text.
                size = sizes[text[first]]
                entry = np.repeat(np.arange(len(first)), size)
                nth = np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size)
                group, copies = flat[(np.cumsum(sizes) - sizes)[text[first]][entry] + nth].T
                word = first[entry]
                key = hashes[word] + mixed(group.astype(np.uint64) + np.uint64(1))
                row, count, docs = summed(key, times[entry] * copies, copies)
                word, group = word[row], group[row]
                found.append((key[row], group, count, docs, strings_of(words.data, words.starts[word], words.ends[word])))
            if found:
                keys, group, count, docs = (np.concatenate([part[i] for part in found]) for i in range(4))
                row, count, docs = summed(keys, count, docs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups.lang[group[row]]), pa.concat_arrays([part[4] for part in found]).take(pa.array(row)),
                     pa.array(group[row]), pa.array(count), pa.array(docs)], ["lang", "term", "group", "count", "docs"])

    return counted


def _merged(least_docs: int):
    """Adds up the parts of each word and keeps words of enough documents."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts")
            sizes = parts.value_lengths().to_numpy()
            group, count, docs = (parts.flatten().field(name).to_numpy() for name in ("group", "count", "docs"))
            term = np.repeat(np.arange(len(batch)), sizes)
            kept = np.add.reduceat(docs, np.cumsum(sizes) - sizes) >= least_docs if len(batch) else np.empty(0, bool)
            row, count = summed(term * (group.max(initial=0) + 1) + group, count)
            chosen = kept[term[row]]
            row, count = row[chosen], count[chosen]
            cuts = np.cumsum(np.bincount(term[row], minlength=len(batch))[kept])[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").filter(pa.array(kept)), batch.column("term").filter(pa.array(kept)),
                 list_column(np.split(group[row], cuts), np.int64), list_column(np.split(count, cuts), np.int64)],
                ["lang", "term", "groups", "counts"])

    return merged


def kept_terms(docs: DataFrame, groups: Groups, least_docs: int) -> DataFrame:
    """Words in enough documents of their language: lang, term, and the groups that have it with their counts."""
    return (distinct_texts(docs)
            .mapInArrow(_term_counts(groups), "lang long, term string, group long, count long, docs long")
            .groupBy("lang", "term").agg(F.collect_list(F.struct("group", "count", "docs")).alias("parts"))
            .mapInArrow(_merged(least_docs), "lang long, term string, groups array<long>, counts array<long>"))


def _sums(group: int, others: np.ndarray, values: np.ndarray, reverse: bool = False) -> pa.RecordBatch:
    own = np.full(len(others), group)
    pair = (others, own) if reverse else (own, others)
    return pa.RecordBatch.from_arrays([*map(pa.array, pair), pa.array(values)], ["group", "other", "value"])


def _alone(groups: Groups):
    """What each group adds to its pairs by its own words, as if no other group had them."""

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = chances(np.zeros(len(groups.totals)), groups.totals)
        for batch in batches:
            for group, counts in zip(batch.column("group").to_pylist(), batch.column("counts")):
                lang = groups.lang[group]
                others = np.arange(*groups.bounds[lang:lang + 2])
                others = others[others != group]
                with_count, terms = np.empty(0, np.int64), np.empty(0, np.int64)
                if counts.is_valid:
                    with_count, terms = (counts.values.field(name).to_numpy() for name in ("count", "terms"))
                own = chances(with_count, groups.totals[group])
                neither = divergence(unseen[group], unseen[others])
                as_own, as_other = groups.distinct[lang] * neither, np.zeros(len(others), np.int64)
                reverse = divergence(unseen[others], unseen[group])
                for chance, times in zip(own, terms):
                    as_own += times * (divergence(chance, unseen[others]) - neither)
                    as_other += times * (divergence(unseen[others], chance) - reverse)
                yield _sums(group, others, as_own)
                yield _sums(group, others, as_other, reverse=True)

    return summed_up


def _shared(groups: Groups):
    """What words that two groups both have add to their pair, beyond the parts of each alone."""

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = chances(np.zeros(len(groups.totals)), groups.totals)
        for batch in batches:
            sizes = batch.column("groups").value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            group, count = (batch.column(name).flatten().to_numpy() for name in ("groups", "counts"))
            term = np.repeat(np.arange(len(batch)), sizes)
            chance = chances(count, groups.totals[group])
            order = np.argsort(group, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                own = group[rows[0]]
                size = sizes[term[rows]]
                at = np.repeat(ends[term[rows]] - np.cumsum(size), size) + np.arange(size.sum())
                mine = np.repeat(chance[rows], size)
                other, theirs = group[at], chance[at]
                value = (divergence(mine, theirs) - divergence(mine, unseen[other])
                         - divergence(unseen[own], theirs) + divergence(unseen[own], unseen[other]))
                first, value = summed(other, value)
                apart = other[first] != own
                yield _sums(own, other[first][apart], value[apart])

    return summed_up


def _typical(groups: Groups):
    """Words that a group has more often than its language, with their divergence."""

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("groups").value_lengths().to_numpy()
            group, count = (batch.column(name).flatten().to_numpy() for name in ("groups", "counts"))
            if not len(group):
                continue
            in_lang = np.repeat(np.add.reduceat(count, np.cumsum(sizes) - sizes), sizes)
            own, usual = chances(count, groups.totals[group]), chances(in_lang, groups.lang_totals[groups.lang[group]])
            more = np.flatnonzero(own > usual)
            term = batch.column("term").take(pa.array(np.repeat(np.arange(len(batch)), sizes)[more]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[more]), term, pa.array(divergence(own[more], usual[more]))], ["group", "item", "value"])

    return valued


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Compare the words of each source with those of the others in its language.

    Words are runs of letters and characters beyond ASCII, with A-Z lower-cased;
    a language keeps those in at least ``least_docs`` of its documents.  With p
    and q the chances of a word in two places, in billionths and counting one
    more than there is, its divergence is (p - q)^2 / q, rounded down.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language, with the sum over all words; part ``term`` the
    ``most_terms`` words that are most above their chance in the language.  Ranks
    begin with the largest value; equal ones are ordered by item.

    A null text, lang or source counts as an empty one.  Every row is a document,
    also when rows repeat.  Sources without any kept word still have their pairs,
    of value 0 where the language has no kept words.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", *(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    groups = Groups.of(docs)
    terms = materialize(kept_terms(docs, groups, least_docs), "terms")
    groups.count(terms)
    each = terms.select(F.inline(F.arrays_zip("groups", "counts")))
    by_count = (each.groupBy(F.col("groups").alias("group"), F.col("counts").alias("count")).agg(F.count("*").alias("terms"))
                .groupBy("group").agg(F.collect_list(F.struct("count", "terms")).alias("counts")))
    alone = spark.range(len(groups.names)).withColumnRenamed("id", "group").join(by_count, "group", "left")
    sums = "group long, other long, value long"
    names = spark.createDataFrame([(i, *name) for i, name in enumerate(groups.names)], "group long, lang string, source string")
    pairs = (alone.mapInArrow(_alone(groups), sums)
             .union(terms.select("groups", "counts").mapInArrow(_shared(groups), sums))
             .groupBy("group", "other").agg(F.sum("value").alias("value"))
             .join(names.select(F.col("group").alias("other"), F.col("source").alias("item")), "other")
             .select("group", F.lit("pair").alias("part"), "item", "value"))
    typical = (terms.mapInArrow(_typical(groups), "group long, item string, value long")
               .select("group", F.lit("term").alias("part"), "item", "value"))
    ranked = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    pairs, typical = (rows.withColumn("rank", F.row_number().over(ranked)) for rows in (pairs, typical))
    return pairs.union(typical.filter(F.col("rank") <= most_terms)).join(names, "group").select(
        "lang", "source", "part", "item", "value", "rank")


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every two sources of a language, and each source's most typical words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
