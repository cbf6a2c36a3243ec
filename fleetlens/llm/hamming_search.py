"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with an index of its values.  Two codes
that differ in few bits differ in very few bits of some segment, so a search
that looks up all values near a query's segments, first at radius 0, then 1
and so on, knows after each step up to which distance it has met every code.
It ends when k codes lie within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.sources.tables import read_table

SEGMENTS, SEGMENT_BITS = 4, 16
NEIGHBOURS = 10
# Queries and codes meet in blocks of about these sizes, one pair of blocks a task.
BLOCK_CODES, BLOCK_QUERIES = 1 << 20, 1 << 14
LEAST_BLOCKS = 8
QUERIES_AT_ONCE = 128


def binary_codes(vectors: DataFrame) -> DataFrame:
    """64-bit codes of vectors: on which side of fixed random planes each lies.

    Reads vec_id and embedding; returns vec_id and code.  Rows with a null or
    empty vector have no code and are left out; null elements count as 0.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(len(batch), np.uint64)
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            values = np.nan_to_num(lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                planes = np.random.default_rng(int(size)).standard_normal((size, SEGMENTS * SEGMENT_BITS))
                sides = values[starts[rows][:, None] + np.arange(size)] @ planes > 0
                codes[rows] = np.packbits(sides, axis=1, bitorder="little").view(np.uint64)[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(codes.view(np.int64))], ["vec_id", "code"])

    return vectors.select("vec_id", "embedding").filter(F.size("embedding") > 0).mapInArrow(
        coded, "vec_id long, code long")


def segments_of(codes: np.ndarray) -> np.ndarray:
    """One row for each segment with its value in every code."""
    return codes.view(np.uint16).reshape(-1, SEGMENTS).T.astype(np.int64)


class SegmentIndex:
    """The codes that have each value in one segment."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values, kind="stable")
        self.values, self.first = np.unique(values[self.order], return_index=True)
        self.first = np.append(self.first, len(values))

    def at_radius(self, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All (value number, code) whose segment differs from the value in ``radius`` bits."""
        if comb(SEGMENT_BITS, radius) < len(self.values):
            flips = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(SEGMENT_BITS), radius)])
            wanted = (values[:, None] ^ flips).ravel()
            place = np.minimum(np.searchsorted(self.values, wanted), len(self.values) - 1)
            hit = np.flatnonzero(self.values[place] == wanted)
            number, place = hit // len(flips), place[hit]
        else:  # fewer values are present than could be
            number, place = np.nonzero(np.bitwise_count(values[:, None] ^ self.values) == radius)
        starts, sizes = self.first[place], self.first[place + 1] - self.first[place]
        codes = self.order[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
        return np.repeat(number, sizes), codes


def nearest(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
            k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest codes of each query but itself: query numbers, code numbers and distances.

    Ties go to the smaller id.
    """
    found = [(np.empty(0, np.int64),) * 3]
    if len(codes) and len(queries):
        parts, query_parts = segments_of(codes), segments_of(queries)
        indexes = [SegmentIndex(part) for part in parts]
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            query, code, distance = _nearest(parts, indexes, ids, query_parts[:, some], query_ids[some], k)
            found.append((query + start, code, distance))
    query, code, distance = (np.concatenate(column) for column in zip(*found))
    return query, code, distance


def _nearest(parts: np.ndarray, indexes: list[SegmentIndex], ids: np.ndarray, query_parts: np.ndarray,
             query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    going = np.arange(len(query_ids))
    counts = np.zeros((len(query_ids), SEGMENTS * SEGMENT_BITS + 1), np.int64)  # met codes by distance
    met = [(np.empty(0, np.int64),) * 3]
    for step in range(SEGMENTS * (SEGMENT_BITS + 1)):
        radius, segment = divmod(step, SEGMENTS)
        number, code = indexes[segment].at_radius(query_parts[segment][going], radius)
        query = going[number]
        bits = np.bitwise_count(query_parts[:, query] ^ parts[:, code]).astype(np.int64)
        # A code met at an earlier step, by another segment, has been counted.
        new = (bits[:segment] > radius).all(axis=0) & (bits[segment + 1:] >= radius).all(axis=0)
        new &= ids[code] != query_ids[query]
        query, code, distance = query[new], code[new], bits.sum(axis=0)[new]
        met.append((query, code, distance))
        np.add.at(counts, (query, distance), 1)
        # Codes up to a distance of ``step`` are near enough in some segment looked up by now.
        going = going[counts[going, :step + 1].sum(axis=1) < k]
        if not len(going):
            break
    query, code, distance = (np.concatenate(column) for column in zip(*met))
    order = np.lexsort((ids[code], distance, query))
    query, code, distance = query[order], code[order], distance[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], code[best], distance[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` codes nearest to each query, by Hamming distance and then id.

    Both tables have vec_id and code.  Returns query_id, rank (from 1),
    vec_id and distance.  A query doesn't find its own vec_id; of repeated
    rows each can be found.  With fewer than k other codes, all are returned.
    """
    def blocks(rows: DataFrame, most: int, least: int) -> int:
        return max(least, -(-rows.count() // most))

    code_blocks, query_blocks = blocks(codes, BLOCK_CODES, LEAST_BLOCKS), blocks(queries, BLOCK_QUERIES, 1)
    number = F.xxhash64("vec_id", "code")
    rows = codes.select("vec_id", "code", F.pmod(number, F.lit(code_blocks)).cast("int").alias("code_block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select("vec_id", "code", F.explode(F.sequence(F.lit(0), F.lit(code_blocks - 1))).alias("code_block"),
                           F.pmod(number, F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(codes: pa.Table, queries: pa.Table) -> pa.Table:
        ids, values, query_ids, query_values = (
            table.column(name).to_numpy() for table in (codes, queries) for name in ("vec_id", "code"))
        query, code, distance = nearest(values.view(np.uint64), ids, query_values.view(np.uint64), query_ids, k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[code], "distance": distance})

    # A stated number of partitions keeps the searches apart, however small their input is.
    spread = (2 * code_blocks * query_blocks, "code_block", "query_block")
    rows, asked = (side.repartition(*spread).groupBy("code_block", "query_block") for side in (rows, asked))
    found = rows.cogroup(asked).applyInArrow(
        search, "query_id long, vec_id long, distance long")
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "distance")


def neighbours_of_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes of every twentieth vector among all."""
    codes = binary_codes(read_table(spark, data_dir, "embeddings"))
    return nearest_codes(codes, codes.filter("vec_id % 20 = 0"))
