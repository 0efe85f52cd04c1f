"""Constraint audits: each returns the violations (or per-column counts) as a DataFrame.

Parquet tables cannot enforce primary keys, uniqueness or NOT NULL, so the declared rules
are checked as Spark aggregations; an empty violation set means the audit passes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import CURRENT_FLAG, VALID_FROM, VALID_TO


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_primary_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows ``(table_name, key_value, rows)`` for key values that are null or repeated.

    A grouped count per key value; partial aggregation keeps a repeated value cheap.
    """
    frames = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        bad = counted.filter(F.col("key_value").isNull() | (F.col("rows") > 1))
        frames.append(bad.select(F.lit(name).alias("table_name"), "key_value", F.col("rows").cast("long")))
    return _union_all(frames)


def audit_not_null(tables: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows ``(table_name, column_name, null_rows)`` for every required column.

    One aggregate per table counts the nulls of all its required columns at once.
    """
    frames = []
    for name, (df, columns) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns])
            ).alias("_s")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "_s.column_name", "_s.null_rows"))
    return _union_all(frames)


def audit_lengths(tables: Mapping[str, tuple[DataFrame, Mapping[str, int]]]) -> DataFrame:
    """Rows ``(table_name, column_name, max_length, too_long, longest)`` per declared column.

    Lengths are in characters (code points); nulls never count as too long.
    """
    frames = []
    for name, (df, limits) in tables.items():
        aggs = []
        for c, limit in limits.items():
            aggs += [
                F.count_if(F.length(c) > F.lit(limit)).alias(f"{c}__too_long"),
                F.max(F.length(c)).alias(f"{c}__longest"),
            ]
        counts = df.agg(*aggs)
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(limit).cast("int").alias("max_length"),
                            F.col(f"{c}__too_long").cast("long").alias("too_long"),
                            F.col(f"{c}__longest").cast("int").alias("longest"),
                        )
                        for c, limit in limits.items()
                    ]
                )
            ).alias("_s")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "_s.*"))
    return _union_all(frames)


def audit_single_current(dim: DataFrame, keys: list[str], key: str) -> DataFrame:
    """Members with more than one current version: how many, and their keys ascending."""
    return (
        dim.filter(F.col(CURRENT_FLAG))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("current_rows"), F.sort_array(F.collect_list(F.col(key).cast("long"))).alias("keys"))
        .filter(F.col("current_rows") > 1)
        .select(*keys, F.col("current_rows").cast("long"), "keys")
    )


def audit_version_intervals(dim: DataFrame, keys: list[str], key: str) -> DataFrame:
    """Rows ``(key, natural keys, problem)`` for broken validity histories.

    'empty': a closed interval that does not end after it starts.  'flag': the current
    flag disagrees with an open or closed end.  For consecutive versions a, b of a member
    (ordered by valid_from, then key), reported on b: 'overlap' when a is open or ends
    after b starts, 'gap' when a ends before b starts.  The window is partitioned by
    member, whose versions number one per load at most.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM).asc_nulls_first(), F.col(key).asc_nulls_first())
    vf, vt, cf = F.col(VALID_FROM), F.col(VALID_TO), F.col(CURRENT_FLAG)
    checks = dim.select(
        F.col(key).cast("long").alias(key),
        *keys,
        vf,
        (vt.isNotNull() & (vt <= vf)).alias("_empty"),
        ((cf & vt.isNotNull()) | (~cf & vt.isNull())).alias("_flag"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
        F.lag(vt).over(w).alias("_prev_to"),
    )
    prev_to = F.col("_prev_to")
    has_prev = F.col("_has_prev")
    problems = F.array(
        F.when(F.col("_empty"), F.lit("empty")),
        F.when(F.col("_flag"), F.lit("flag")),
        F.when(has_prev & (prev_to.isNull() | (prev_to > F.col(VALID_FROM))), F.lit("overlap")),
        F.when(has_prev & (prev_to < F.col(VALID_FROM)), F.lit("gap")),
    )
    return checks.select(key, *keys, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
