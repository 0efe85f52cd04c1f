"""Dense, repeatable surrogate keys computed across the whole data set.

A window ``row_number()`` without a partition sends every row to one task.  Instead the
rows are range-partitioned and sorted on the natural key, each row gets its position
inside its partition, and a prefix sum of the per-partition counts turns that into a
global position.  The range-partitioned frame is checkpointed to the shared checkpoint
folder first: range bounds come from sampling, so the counts and the positions must be
taken from one fixed materialisation, which the checkpoint also protects against
executor loss.  The per-partition count table has one row per partition, so it is
broadcast with a known bound.  Only a caller that knows its members to be few, such as the
events of a sport or the editions of the games, may ask for one sorted window instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root


def _order_cols(order_by: list[str | Column], nulls_first: bool) -> list[Column]:
    out = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    return out


def assign_keys(
    df: DataFrame,
    order_by: list[str | Column],
    name: str,
    start_after: int = 0,
    nulls_first: bool = True,
    few: bool = False,
) -> DataFrame:
    """Add ``name`` = start_after + 1..N in ascending ``order_by`` order, without gaps.

    Keys are unique and do not depend on partitioning; rows tied on ``order_by`` get
    consecutive keys in an unspecified order, so give a total order for repeatable keys.
    ``few`` declares that the rows stay few however much data is loaded, and has one task
    sort them.
    """
    order = _order_cols(order_by, nulls_first)
    if few:
        w = Window.orderBy(*order)
        return df.withColumn(name, (F.lit(int(start_after)) + F.row_number().over(w)).cast("long"))
    return _assign_keys_distributed(df, order, name, start_after)


def _assign_keys_distributed(df: DataFrame, order: list[Column], name: str, start_after: int) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.orderBy(*order)
    tagged = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.lit(int(start_after)) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)).cast("long"),
    )
    return keyed.drop("_part", "_pos", "_first", "_offset")


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
