"""Dense, ordered surrogate numbers for large tables without a single-partition window.

The rows are range-partitioned and sorted on the order columns; within each
partition a row's place comes from ``monotonically_increasing_id`` (partition
index in the high bits, row index in the low bits), and each partition's
offset is the number of rows in the partitions before it. The per-partition
counts are one small aggregate whose size is the number of partitions.

Range bounds are sampled anew by every action, so the numbered rows are
written once with a reliable ``checkpoint()`` (to the session's checkpoint
folder) before the counts are taken; both passes then read the same rows,
and losing an executor afterwards cannot renumber anything.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import checkpoint_root

ROW_BITS = 33


def dense_ids(df: DataFrame, order_cols: list[str], name: str = "id", start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Adds ``name``: start, start + 1, ... in ascending order of ``order_cols``.

    The order must be total (unique order keys) for the numbers to follow it
    exactly; ties are numbered in an arbitrary but fixed order.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_m", F.monotonically_increasing_id())
              .withColumn("_p", F.shiftright(F.col("_m"), ROW_BITS))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_p").count().orderBy("_p").collect()
    before = accumulate((row["count"] for row in counts), initial=start)
    offsets = df.sparkSession.createDataFrame([(row["_p"], first) for row, first in zip(counts, before)], "_p long, _first long")
    local = F.col("_m") - F.shiftleft(F.col("_p"), ROW_BITS)
    # One row for each partition, so the offsets always fit a broadcast.
    return (ranged.join(F.broadcast(offsets), "_p")
            .select(*[ranged[c] for c in df.columns], (F.col("_first") + local).cast("long").alias(name)))
