"""Global row positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. ``with_position`` instead range-partitions on the sort key, numbers
rows inside each partition (``monotonically_increasing_id`` follows the
sorted order within a partition), and adds the partition's offset: the
running total of the sizes of the partitions before it. Only the per-
partition counts, one row per partition, are combined in a small window.

The numbered rows are checkpointed (written to the shared checkpoint folder)
before counting: range bounds come from sampling, so the row numbers and the
partition sizes must come from one materialized partitioning, not from two
separately planned ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpoint_root

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Add a 1-based position in ``order``, which must be a total order. Over two billion rows need ``dtype`` long."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    counts = (ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("_offset", F.sum("_n").over(Window.orderBy("_part")
                                                                  .rowsBetween(Window.unboundedPreceding, -1)))
                    .select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset")))
    return (ranged.withColumn("_part", part).withColumn("_local", local)
                  .join(F.broadcast(counts), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(dtype))
                  .drop("_mid", "_part", "_local", "_offset"))
