"""Top-k per group without funnelling a large group into one task.

Rows are first ranked inside (group, shard) partitions, where the shard is
a hash of a row's identity, and only each shard's first k rows survive.
The exact top k of a group is contained in the union of its shards' top
k, so the second ranking runs over at most k * shards rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    shard_by: Sequence[str],
    rank_col: str = "rank",
    shards: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_by``.

    ``order_by`` must be a total order (break ties explicitly) so ranks
    are deterministic.  ``shard_by`` names the columns that spread a
    group's rows over ``shards`` partial rankings.  An empty ``group_by``
    ranks the whole table.
    """
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in shard_by]), F.lit(shards))
    local = Window.partitionBy(*group_by, "_shard").orderBy(*order_by)
    kept = (df.withColumn("_shard", shard)
            .withColumn("_local_rank", F.row_number().over(local))
            .where(F.col("_local_rank") <= k)
            .drop("_local_rank", "_shard"))
    final = Window.partitionBy(*group_by).orderBy(*order_by) if group_by else Window.orderBy(*order_by)
    return kept.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
