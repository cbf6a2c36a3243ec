"""Removal of lines that many documents have, such as menus and notices.

Hashes of all lines are partitioned by range and sorted by document and
position.  One pass over them counts the first occurrence in each document and
passes on the lines of hashes with enough of them.  A hash that fills
several ranges is counted in each, and the counts of the few hashes at the
ends of ranges are added up afterwards, so a very common line is spread over
tasks.  The outcome is one compressed bitmap of kept lines for each document.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import hashed_bytes, lowered_bytes, slices, trimmed
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table

LEAST_DOCS = 10
LEAST_LENGTH = 1  # code points of a trimmed line
_NEWLINE = 10
_ROW = ("key", "doc", "text_key", "line")


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line of some texts, and the bounds of each text's lines."""
    breaks = np.flatnonzero(data == _NEWLINE)
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))  # each text has a line more than breaks
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    is_last = np.zeros(first[-1], bool)
    is_last[first[1:] - 1] = True
    ends[is_last], ends[~is_last] = bounds[1:], breaks
    is_first = np.zeros(first[-1], bool)
    is_first[first[:-1]] = True
    starts[is_first], starts[~is_first] = bounds[:-1], breaks + 1
    return starts, ends, first


def _hashed_lines(least_length: int):
    """Turns texts into a row for each line that is long enough."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                data, bounds = lowered_bytes(part.column("text"))
                starts, ends, first = line_bounds(data, bounds)
                number = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
                text = np.repeat(np.arange(len(part)), np.diff(first))
                starts, ends = trimmed(data, starts, ends)
                points = np.append(0, np.cumsum(data & 0xC0 != 0x80))  # continuation bytes aside
                long = points[ends] - points[starts] >= max(least_length, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed_bytes(data, starts[long], ends[long]).view(np.int64)),
                     part.column("doc").take(pa.array(text[long])), part.column("text_key").take(pa.array(text[long])),
                     pa.array(number[long])], _ROW)

    return hashed


def _in_many_documents(least_docs: int):
    """Passes on the lines of hashes with enough documents, from rows in order.

    Rows of a partition's first and last hash that has too few documents there
    keep the hash, as ``edge``; rows without a line hold the documents of these
    two hashes in the partition.
    """

    def rows_of(part: np.ndarray, edge: np.ndarray | None = None, docs: np.ndarray | None = None) -> pa.RecordBatch:
        nothing = pa.nulls(len(part), pa.int64())
        columns = [nothing] * 3 if docs is not None else [pa.array(part[:, i]) for i in (1, 2, 3)]
        return pa.RecordBatch.from_arrays(
            [*columns, nothing if edge is None else pa.array(edge), nothing if docs is None else pa.array(docs)],
            ["doc", "text_key", "line", "edge", "edge_docs"])

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((0, 4), np.int64)  # not passed on yet: those of the last hash, while it has too few documents
        last, passed = None, 0  # the last row passed on, and the documents of its hash so far
        opening = None  # the partition's first hash
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = np.vstack([rows, np.column_stack([batch.column(name).to_numpy() for name in _ROW])])
            if not len(rows):
                continue
            opening = rows[0, 0] if opening is None else opening
            before = np.vstack([~rows[:1] if last is None else last[None], rows[:-1]])
            starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
            new = np.add.reduceat((rows[:, :3] != before[:, :3]).any(axis=1).astype(np.int64), starts)
            docs = new.copy()
            if last is not None and last[0] == rows[0, 0]:
                docs[0] += passed
            enough = docs >= least_docs
            waits = batch is not None and not enough[-1]
            runs = len(starts) - waits
            left = starts[-1] if waits else len(rows)
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))[:left]
            at_edge = rows[starts, 0] == opening
            if batch is None:
                at_edge[-1] = True
            yield rows_of(rows[:left][enough[run]])
            unsure = rows[:left][(~enough & at_edge)[run]]
            yield rows_of(unsure, unsure[:, 0])
            # The first hash's documents are told piece by piece, the last one's below.
            first = np.flatnonzero(rows[starts[:runs], 0] == opening)
            yield rows_of(first, rows[starts[first], 0], new[first])
            if left:
                last, passed = rows[left - 1], docs[runs - 1]
            rows = rows[left:]
        if last is not None and last[0] != opening:
            yield rows_of(last[None], last[:1], np.array([passed]))

    return streamed


def common_lines(docs: DataFrame, least_docs: int, least_length: int) -> DataFrame:
    """Lines found in at least ``least_docs`` documents, as doc, text_key and line number."""
    line_rows = docs.select("doc", "text_key", "text").mapInArrow(
        _hashed_lines(least_length), "key long, doc long, text_key long, line long")
    found = materialize(
        line_rows.repartitionByRange("key", "doc", "text_key").sortWithinPartitions(*_ROW)
        .mapInArrow(_in_many_documents(least_docs), "doc long, text_key long, line long, edge long, edge_docs long"),
        "common-lines")
    # Two hashes for each partition at most.
    edges = found.filter("edge_docs is not null").groupBy("edge").agg(F.sum("edge_docs").alias("docs"))
    edges = edges.filter(F.col("docs") >= least_docs).select("edge")
    lines = found.filter("line is not null")
    return (lines.filter("edge is null").select("doc", "text_key", "line")
            .union(lines.join(F.broadcast(edges), "edge", "left_semi").select("doc", "text_key", "line")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for count, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped")):
            keeps = np.ones(count, bool)
            if dropped.is_valid:
                keeps[dropped.values.to_numpy()] = False
            bitmaps.append(zlib.compress(np.packbits(keeps).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("doc", "text_key", "n_lines", "n_dropped")), pa.array(bitmaps, pa.binary())],
            ["doc", "text_key", "n_lines", "n_dropped", "keeps"])


def with_keys(docs: DataFrame) -> DataFrame:
    """Ids and texts with doc and text_key, which together tell documents apart, also those without an id."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(0)).alias("doc"),
                       F.xxhash64(text, F.isnull("doc_id")).alias("text_key"))


def line_bitmaps(docs: DataFrame, least_docs: int = LEAST_DOCS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """For each document a bitmap of the lines that stay.

    Lines end at newlines.  They are alike if they are the same without white
    space at both ends and with A-Z lower-cased.  A line of at least
    ``least_length`` code points that at least ``least_docs`` documents have
    goes from all of them; blank lines always stay.

    Returns the two keys of ``with_keys``, n_lines, n_dropped and keeps,
    compressed bits in the order of lines; ``keep_lines`` applies them.
    A null or empty text is one blank line.  Rows that repeat a doc_id and its
    text are one document with one bitmap.
    """
    docs = with_keys(docs)
    dropped = common_lines(docs, least_docs, least_length).groupBy("doc", "text_key").agg(F.collect_set("line").alias("dropped"))
    n_lines = F.octet_length("text") - F.octet_length(F.translate("text", "\n", "")) + 1
    sizes = docs.groupBy("doc", "text_key").agg(F.max(n_lines.cast("long")).alias("n_lines"))
    return (sizes.join(dropped, ["doc", "text_key"], "left")
            .select("doc", "text_key", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), "dropped")
            .mapInArrow(_packed, "doc long, text_key long, n_lines long, n_dropped long, keeps binary"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i in np.flatnonzero(batch.column("n_dropped").to_numpy()):
            keeps = np.unpackbits(np.frombuffer(zlib.decompress(batch.column("keeps")[i].as_py()), np.uint8))
            texts[i] = "\n".join(itertools.compress(texts[i].split("\n"), keeps))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_lines"), batch.column("n_dropped"), pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "text"])


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every document's text with the lines that its bitmap keeps, as doc_id, n_lines, n_dropped and text."""
    return (with_keys(docs).join(bitmaps, ["doc", "text_key"])
            .select("doc_id", "text", "n_lines", "n_dropped", "keeps").mapInArrow(_kept, "doc_id long, n_lines long, n_dropped long, text string"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the digest of its text without lines that ten documents have."""
    docs = read_table(spark, data_dir, "documents")
    return keep_lines(docs, line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
