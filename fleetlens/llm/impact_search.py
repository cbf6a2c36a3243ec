"""The documents that score highest for a text, by the best position algorithm.

Each task holds a block of documents with an impact list for each term: what
the term adds to the score of every document that has it, highest first.  All
lists of an item are read in step, and a document met in one list gets its
full score by direct accesses to the others.  The best position of a list is
the one up to which all documents have been met, in whatever list.  No other
document can score more than the impacts right after the best positions add up
to; reading ends once that is strictly below the last of the best documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import slices, words_of
from fleetlens.operators.topk import top_k
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

BEST = 10
# Items are searched for together while they have up to so many terms.
ITEM_TERMS = 2_000_000
# A block of documents is closed at so many (document, term) pairs.
BLOCK_PAIRS = 2_000_000
FIRST_DEPTH = 32  # of lists; doubled as long as reading goes on
_NO_ID = -2**63  # stands for a null doc_id

_NO_TERM = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_NUMBERS = ("doc", "n_terms", "pair_term", "pair_doc", "pair_count")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = words_of(batch.column("text"), lower=True, gaps=_NO_TERM)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(words.text_of())), pa.array(words.hashes().view(np.int64))],
            ["item_id", "term"])


@dataclass
class Items:
    """Items that are searched for together, with their terms as numbers."""

    ids: list[int | None]
    terms: list[np.ndarray]
    known: np.ndarray  # sorted hashes of all their terms
    weights: np.ndarray | None = None
    docs: int = 0  # documents with any term, and all terms of theirs
    length: int = 0

    @staticmethod
    def of(rows: Iterator) -> Items:
        ids, hashes = [], []
        for row in rows:
            ids.append(row["item_id"])
            hashes.append(np.array(row["terms"], np.int64).view(np.uint64))
        known = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        return Items(ids, [np.searchsorted(known, own) for own in hashes], known)

    def weigh(self, index: DataFrame) -> None:
        """Take the number of documents, their length and each term's weight from the index."""
        length = F.aggregate("n_terms", F.lit(0).cast("long"), lambda total, n: total + n)
        total = index.agg(F.sum(F.size("doc")), F.sum(length)).first()
        self.docs, self.length = total[0] or 0, total[1] or 0
        holders = np.zeros(len(self.known), np.int64)
        for row in index.select(F.explode("pair_term").alias("term")).groupBy("term").count().toLocalIterator():
            holders[row["term"]] = row["count"]
        self.weights = np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def _indexed(known: np.ndarray):
    """Turns texts into rows of many documents: their lengths and how often each has which known term."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                words = words_of(part.column("text"), lower=True, gaps=_NO_TERM)
                lengths, hashes = np.diff(words.first), words.hashes()
                has_terms = lengths > 0
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                doc = (np.cumsum(has_terms) - 1)[words.text_of()[found]]
                pairs, counts = np.unique(at[found] * len(part) + doc, return_counts=True)
                term, doc = np.divmod(pairs, len(part))
                arrays = (part.column("doc_id").to_numpy()[has_terms], lengths[has_terms], term, doc, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), pa.array(array.astype(np.int64)))
                     for array in arrays], _NUMBERS)

    return indexed


class Block:
    """Impact lists of some documents."""

    def __init__(self, items: Items, parts: list[dict[str, np.ndarray]]):
        before = np.cumsum([0, *(len(part["doc"]) for part in parts)])
        self.ids, length, term, count = (np.concatenate([part[name] for part in parts])
                                         for name in ("doc", "n_terms", "pair_term", "pair_count"))
        doc = np.concatenate([part["pair_doc"] + n for part, n in zip(parts, before)])
        order = np.argsort(term, kind="stable")  # documents stay in order
        term, self.doc, count = term[order], doc[order], count[order]
        long = 10 + 90 * length * items.docs // items.length
        self.impact = items.weights[term] * (10**9 * count // (1000 * count + 8 * long[self.doc]))
        self.bounds = np.searchsorted(term, np.arange(len(items.known) + 1))
        by_impact = np.lexsort((-self.impact, term))
        self.ranked_doc, self.ranked_impact = self.doc[by_impact], self.impact[by_impact]

    def scores(self, docs: np.ndarray, lists: list[tuple[int, int]]) -> np.ndarray:
        """Full scores by direct accesses to each list."""
        total = np.zeros(len(docs), np.int64)
        for start, end in lists:
            own = self.doc[start:end]
            at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            total += np.where(own[at] == docs, self.impact[start:end][at], 0)
        return total

    def search(self, terms: np.ndarray, best: np.ndarray, most: int) -> np.ndarray:
        """The best (-score, id) rows of an item, given those from other blocks."""
        lists = [(a, b) for a, b in zip(self.bounds[terms].tolist(), self.bounds[terms + 1].tolist()) if a < b]
        seen = np.zeros(len(self.ids), bool)
        position = [start for start, _ in lists]  # the first one in each list whose document has not been met
        depth, read = FIRST_DEPTH, 0
        while lists:
            met = np.unique(np.concatenate([self.ranked_doc[start + read:min(start + depth, end)] for start, end in lists]))
            met = met[~seen[met]]
            seen[met] = True
            found = np.column_stack([-self.scores(met, lists), self.ids[met]])
            best = np.concatenate([best, found[found[:, 0] < 0]])
            best = best[np.lexsort((best[:, 1], best[:, 0]))[:most]]
            limit = 0
            for i, (_, end) in enumerate(lists):
                ahead = seen[self.ranked_doc[position[i]:end]]
                position[i] += len(ahead) if ahead.all() else int(ahead.argmin())
                limit += int(self.ranked_impact[position[i]]) if position[i] < end else 0
            if limit == 0 or len(best) == most and limit < -best[-1, 0]:
                break
            read, depth = depth, 2 * depth
        return best


def _searched(shared, most: int):
    """Finds each item's best documents among those of a partition, block by block."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        best = [np.empty((0, 2), np.int64)] * len(items.ids)
        parts, pairs = [], 0
        for batch in itertools.chain(batches, [None]):
            rows = range(len(batch)) if batch is not None else [None]
            for i in rows:
                if i is not None:
                    parts.append({name: batch.column(name)[i].values.to_numpy() for name in _NUMBERS})
                    pairs += len(parts[-1]["pair_doc"])
                if parts and (i is None or pairs >= BLOCK_PAIRS):
                    block = Block(items, parts)
                    best = [block.search(terms, own, most) for terms, own in zip(items.terms, best)]
                    parts, pairs = [], 0
        found = np.concatenate([np.empty((0, 2), np.int64), *best])
        item = np.repeat(np.arange(len(best)), [len(own) for own in best]).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([items.ids[i] for i in item], pa.int64()), pa.array(found[:, 1]), pa.array(-found[:, 0])],
            ["item_id", "doc_id", "score"])

    return searched


def search_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` documents with the highest scores for each item's text.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII,
    with A-Z lower-cased.  A document's score adds up, over the item's distinct
    terms, the rarity of the term times how often the document has it, which
    levels off sooner in short documents.  All of it is whole numbers.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only.
    Equal scores are ordered by doc_id, a null one first.  Null texts have no
    terms.  Repeated rows of documents are each ranked; rows that share an
    item_id are one item with the terms of all.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = materialize(
        items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_item_terms, "item_id long, term long")
        .groupBy("item_id").agg(F.collect_set("term").alias("terms")), "items")
    lots = -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // ITEM_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for lot in range(lots):
        chosen = Items.of(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot).toLocalIterator())
        if not chosen.ids:
            continue
        index = materialize(docs.mapInArrow(_indexed(chosen.known), ", ".join(f"{name} array<long>" for name in _NUMBERS)), "impacts")
        chosen.weigh(index)
        searched = _searched(spark.sparkContext.broadcast(chosen), most)
        found = found.union(index.mapInArrow(searched, "item_id long, doc_id long, score long"))
    ranked = top_k(found, ["item_id"], [F.desc("score"), F.col("doc_id")], most, ["doc_id"])
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
