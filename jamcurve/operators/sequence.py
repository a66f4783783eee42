"""Running offsets within ordered groups, without sending a group to one task.

``running_offsets`` numbers the rows of each group in a given order by a
running sum of their sizes (the offset of a row is the total size of the rows
before it in its group).  A window ``sum(...) over (partition by group order
by key)`` would do the same but moves every group into a single task; one
street can hold a third of all rows.  Instead the rows are range-partitioned
on (group, key), each task sums its own slice, and the slice totals (one row
per task and group) are prefix-summed and added back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamcurve.session import work_root


def running_offsets(df: DataFrame, group: str, key: str, size: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``offset``: sum of ``size`` over the rows before each row in its group.

    Rows are ordered by ``key`` within ``group`` (keys unique within a group).
    """
    spark = df.sparkSession
    work_root(spark)   # the checkpoint folder must be set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The sliced rows feed two branches (slice sums and slice totals); they are
    # checkpointed once so the input is computed and range-partitioned once.
    ranged = (df.repartitionByRange(n, group, key)
              .sortWithinPartitions(group, key)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())

    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])

    def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of one slice arrive in (group, key) order; a group may span batches.
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            sizes = pdf[size].astype("int64")
            within = sizes.groupby(pdf[group], sort=False).cumsum() - sizes
            start = pdf[group].map(carry).fillna(0).astype("int64")
            pdf = pdf.assign(_local=within + start)
            totals = sizes.groupby(pdf[group], sort=False).sum()
            for g, t in totals.items():
                carry[g] = carry.get(g, 0) + int(t)
            yield pdf

    local = ranged.mapInPandas(local_sums, out_schema)
    slice_totals = (ranged.groupBy(group, "_slice").agg(F.sum(size).alias("_slice_total")))
    before = Window.partitionBy(group).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slice_starts = slice_totals.withColumn(
        "_slice_start", F.sum("_slice_total").over(before) - F.col("_slice_total")) \
        .select(group, "_slice", "_slice_start")
    return (local.join(slice_starts, [group, "_slice"])
            .withColumn("offset", F.col("_slice_start") + F.col("_local"))
            .drop("_slice", "_local", "_slice_start"))
