"""Removal of passages that earlier documents already have, by relative Lempel-Ziv parsing.

Every document is factored against all documents with smaller ids.  The
reference is indexed in blocks: where a text is cut into blocks depends only
on the words near the cut, so a copied passage is cut alike wherever it
stands, and a block found in the index stands for all windows in it.
Consecutive found blocks make one factor.  A factor may begin or end inside
a block; there, windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.llm.words import Words, run_hashes, run_of_words, slices, words_of
from fleetlens.session import shared_dir
from fleetlens.sources.tables import read_table

WINDOW_WORDS = 50
# A window is filed under the smallest hash of so many words in a row within it.
ANCHOR_WORDS = 10
# Buckets of documents with work left, known to all tasks as a coarse filter.
DOC_BUCKETS = 1 << 18
_BLOCK_BASE = 0xE7037ED1A0B428DB


@dataclass
class Blocks:
    """Windows of some texts in blocks: all windows of a block have one anchor."""

    windows: np.ndarray  # first word of each window
    anchors: np.ndarray  # of each window
    first: np.ndarray  # block i has windows first[i] to first[i + 1]
    hashes: np.ndarray  # of each block's words

    def block_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.hashes)), np.diff(self.first))


def blocks_of(words: Words, hashes: np.ndarray) -> Blocks:
    """Cut all windows of the texts into blocks where their anchor changes."""
    windows = np.flatnonzero(words.room() >= WINDOW_WORDS)
    if not len(windows):
        return Blocks(windows, hashes[:0], np.zeros(1, np.int64), hashes[:0])
    lowest = run_of_words(hashes, np.arange(len(hashes) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    span, need = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while span < need:  # from minima over ``span`` places to those over up to twice as many
        step = min(span, need - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    anchors = lowest[windows]
    cuts = np.flatnonzero((np.diff(windows) != 1) | (np.diff(anchors) != 0)) + 1
    first = np.concatenate([[0], cuts, [len(windows)]])
    return Blocks(windows, anchors, first, run_hashes(
        hashes, windows[first[:-1]], windows[first[1:] - 1] + WINDOW_WORDS, _BLOCK_BASE))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of each block of each document."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            words = words_of(batch.column("text").slice(start, end - start))
            blocks = blocks_of(words, words.hashes())
            owner = words.text_of()[blocks.windows[blocks.first[:-1]]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, end - start).take(pa.array(owner)),
                 _signed(blocks.anchors[blocks.first[:-1]]), _signed(blocks.hashes)], ["doc_id", "anchor", "block"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of each window whose anchor is to be checked in its document."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            words = words_of(part.column("text"))
            hashes = words.hashes()
            blocks = blocks_of(words, hashes)
            owner = words.text_of()[blocks.windows]
            wanted = _listed(part.column("anchors"), owner, blocks.anchors)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner[wanted])), _signed(blocks.anchors[wanted]),
                 _signed(run_of_words(hashes, blocks.windows[wanted], WINDOW_WORDS))], ["doc_id", "anchor", "window"])


def _listed(lists: pa.ListArray, owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of the row that owns it; ``owner`` ascends."""
    found = np.zeros(len(values), bool)
    bounds = np.searchsorted(owner, np.arange(len(lists) + 1))
    for row in np.flatnonzero(np.diff(bounds)):
        if lists[row].is_valid and len(lists[row]):
            own = slice(bounds[row], bounds[row + 1])
            found[own] = np.isin(values[own], lists[row].values.to_numpy().view(np.uint64))
    return found


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its repeated windows."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            texts = part.column("text")
            words = words_of(texts)
            counts, removed = np.diff(words.first), np.zeros(len(texts), np.int64)
            if part.column("blocks").null_count + part.column("windows").null_count < 2 * len(texts):
                hashes = words.hashes()
                blocks = blocks_of(words, hashes)
                owner = words.text_of()[blocks.windows]
                again = _listed(part.column("blocks"), owner, blocks.hashes[blocks.block_of()])
                again |= _listed(part.column("windows"), owner, run_of_words(hashes, blocks.windows, WINDOW_WORDS))
                cover = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(cover, blocks.windows[again], 1)
                np.add.at(cover, blocks.windows[again] + WINDOW_WORDS, -1)
                gone = np.cumsum(cover)[:-1] > 0
                removed = np.bincount(words.text_of()[gone], minlength=len(texts))
                texts = _without(texts, words, gone, removed)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), texts, pa.array(counts), pa.array(removed), part.column("others")],
                ["doc_id", "text", "n_words", "n_removed", "others"])


def _without(texts: pa.StringArray, words: Words, gone: np.ndarray, removed: np.ndarray) -> pa.StringArray:
    """The texts less the words that are gone and the white space after each."""
    out = texts.to_pylist()
    for i in np.flatnonzero(removed):
        own = slice(words.first[i], words.first[i + 1])
        starts, lost, source = words.starts[own], gone[own], out[i].encode()
        starts = starts - words.starts[own.start] + len(source) - len(source.lstrip(b" \t\n\v\f\r"))
        starts[0] = 0
        edges = np.flatnonzero(np.diff(np.concatenate([[True], lost, [True]]).astype(np.int8)))
        ends = np.append(starts, len(source))
        kept = b"".join(source[ends[a]:ends[b]] for a, b in zip(edges[::2], edges[1::2]))
        out[i] = kept.decode()
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Cut from each document what a document with a smaller doc_id already has.

    A word goes when one of the 50-word windows over it also starts in a
    document with a smaller doc_id, as the input has them.  Returns doc_id,
    text (what is left, with its white space), n_words and n_removed.  A
    null text is empty; texts of fewer than 50 words stay whole, and so do
    passages that only one document repeats.  Rows with equal doc_id count
    as one document.  Columns named in ``others`` are passed on, the rest not.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).alias("text")
    whole = docs.select("doc_id", text, F.struct(F.lit(0).alias("none"), *others).alias("others"))
    docs = docs.select("doc_id", text)
    blocks = docs.mapInArrow(_index_rows, "doc_id long, anchor long, block long").distinct().checkpoint()
    index = blocks.groupBy("anchor", "block").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    copied = (blocks.join(index.filter("first_doc < last_doc"), ["anchor", "block"]).filter("doc_id > first_doc")
              .groupBy("doc_id").agg(F.collect_list("block").alias("blocks")))
    # Where blocks differ under one anchor, the first document of each shows its windows.
    split = (index.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("first_doc").alias("a"),
                                         F.max("first_doc").alias("b")).filter("kinds > 1 and a < b"))
    checked = (index.join(split, "anchor", "left_semi").select(F.col("first_doc").alias("doc_id"), "anchor")
               .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")).checkpoint())
    windows = _only_some(docs, checked).join(checked, "doc_id").mapInArrow(
        _window_rows, "doc_id long, anchor long, window long").distinct().checkpoint()
    firsts = (windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("docs"))
              .filter("docs > 1"))
    found = (windows.join(firsts, ["anchor", "window"]).filter("doc_id > first_doc")
             .groupBy("doc_id").agg(F.collect_list("window").alias("windows")))
    repeats = copied.join(found, "doc_id", "full").checkpoint()
    cut = StructType([*StructType.fromDDL("doc_id long, text string, n_words long, n_removed long"), whole.schema["others"]])
    none = F.lit(None).cast("array<long>")
    touched = _only_some(whole, repeats).join(repeats, "doc_id", "left")
    rest = _only_some(whole, repeats, "left_anti").withColumns({"blocks": none, "windows": none})
    return touched.mapInArrow(_cut_rows, cut).unionByName(rest.mapInArrow(_cut_rows, cut)).select(
        "doc_id", "text", "n_words", "n_removed", *(f"others.{name}" for name in others))


def _only_some(docs: DataFrame, listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents in the same buckets as the listed ones, or the others with ``left_anti``.

    The buckets are of a fixed number, so tasks can hold them all; most texts
    then needn't be moved to meet the listed documents.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(DOC_BUCKETS))
    buckets = listed.select(bucket.alias("bucket")).distinct()
    return docs.withColumn("bucket", bucket).join(F.broadcast(buckets), "bucket", how).drop("bucket")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps when repeated 50-word passages are removed."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
