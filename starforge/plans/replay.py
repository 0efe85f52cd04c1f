"""Apply a sequence of master-data snapshot batches to the type 2 athlete dimension.

Batches are applied in arrival order.  A batch whose as-of time is earlier than the
newest version already in the dimension arrived too late to be applied without
rewriting history, so it is rejected and recorded instead.  The dimension is written
after every applied batch, which also cuts the lineage between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import ATHLETE_KEY, ATHLETE_SPEC, VALID_FROM
from starforge.functions.scalars import ts_literal
from starforge.operators.keys import assign_keys, max_key
from starforge.operators.scd import LoadTimeError, scd2_merge, scd2_summary, union_parts, version_columns
from starforge.plans.athletes import athlete_snapshot_batch
from starforge.plans.warehouse import key_audit, run_together
from starforge.sources.tables import latest_version_path, path_exists, prune_versions, read_table, write_table


def batch_calendar(snapshots: DataFrame, order: list[str]) -> list:
    """(snapshot_ts, first arrival) per batch, ordered by ``order``: one small row per batch."""
    return snapshots.groupBy("snapshot_ts").agg(F.min("received_at").alias("arrived")).orderBy(*order).collect()


LOG_SCHEMA = (
    "batch_no int, snapshot_ts timestamp_ntz, arrived timestamp_ntz, status string, snapshot_ids bigint, "
    "rejected_ids bigint, unchanged_ids bigint, changed_ids bigint, new_ids bigint, absent_ids bigint, "
    "closed_rows bigint, opened_rows bigint"
)


def replay_snapshot_batches(spark: SparkSession, snapshots: DataFrame, existing: DataFrame, root: str,
                            log: bool = False, by_time: bool = False,
                            applied: Callable[[object, DataFrame], None] = lambda ts, dim: None) -> DataFrame:
    """Merge every batch in arrival order into ``existing``; return the final dimension.

    With ``by_time`` the batches are merged in the order of their as-of times instead, so
    that only those older than ``existing`` are late.  ``applied`` is called with the as-of
    time of each applied batch and the dimension stored after it.
    Side tables under ``root``: ``late_batches`` (rejected batches) and
    ``conflicting_ids_NNN`` (IDs left out of batch NNN for having two different rows), and
    with ``log`` a ``batch_log`` table holding one row per batch (see :func:`replay_log`).
    The merge itself checks the load time against the newest version, so a late batch is
    detected by the same single aggregate that finds the largest key.
    """
    dim = existing
    late = []
    logs = []
    for i, batch in enumerate(batch_calendar(snapshots, ["snapshot_ts"] if by_time else ["arrived", "snapshot_ts"])):
        ts = batch["snapshot_ts"]
        snap = athlete_snapshot_batch(snapshots, ts)
        try:
            merged = scd2_merge(dim, snap.rows, ATHLETE_SPEC, ts)
        except LoadTimeError as exc:
            late.append((ts, batch["arrived"], exc.newest))
            if log:
                logs.append(_late_row(spark, i, ts, batch["arrived"]))
            continue
        conflicts = snap.rejected.withColumn("snapshot_ts", ts_literal(ts))
        jobs = [
            lambda: write_table(merged.dimension, f"{root}/dim_athlete", check=key_audit("dim_athlete", ATHLETE_KEY)),
            lambda: write_table(conflicts, f"{root}/conflicting_ids_{i:03d}"),
        ]
        if log:
            summary = scd2_summary(dim, snap, merged, ATHLETE_SPEC).select(
                F.lit(i).cast("int").alias("batch_no"), ts_literal(ts).alias("snapshot_ts"),
                ts_literal(batch["arrived"]).alias("arrived"), F.lit("applied").alias("status"), "*",
            )
            jobs.append(lambda: write_table(summary, f"{root}/batch_log_{i:03d}"))
        dim = run_together(jobs)[0]
        applied(ts, dim)
        if log:
            logs.append(read_table(spark, f"{root}/batch_log_{i:03d}"))
    late_df = spark.createDataFrame(
        late, "snapshot_ts timestamp_ntz, arrived timestamp_ntz, newest_valid_from timestamp_ntz"
    )
    write_table(late_df, f"{root}/late_batches")
    if log:
        combined = logs[0] if logs else spark.createDataFrame([], LOG_SCHEMA)
        for part in logs[1:]:
            combined = combined.unionByName(part)
        write_table(combined, f"{root}/batch_log")
    return dim


def _late_row(spark: SparkSession, i: int, ts, arrived) -> DataFrame:
    return spark.createDataFrame([(i, ts, arrived, "late") + (None,) * 8], LOG_SCHEMA)


def replay_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch in arrival order: applied or late, and for an applied batch the
    snapshot, rejected, unchanged, changed, new and absent IDs and the closed and opened
    versions of its merge."""
    return read_table(spark, f"{root}/batch_log", LOG_SCHEMA)


def in_order_so_far(snapshots: DataFrame, stored: Iterable[tuple[object, DataFrame]]) -> tuple | None:
    """The last of the ``stored`` (as-of time, dimension) pairs before any batch that a newer one overtook."""
    times = [b["snapshot_ts"] for b in batch_calendar(snapshots, ["arrived", "snapshot_ts"])]
    overtaken = [ts for ts, newest in zip(times, accumulate(times, max)) if ts < newest]
    kept = [pair for pair in stored if not overtaken or pair[0] < min(overtaken)]
    return kept[-1] if kept else None


def apply_late_batches(spark: SparkSession, snapshots: DataFrame, existing: DataFrame, published: str,
                       root: str, stored: Iterable[tuple[object, DataFrame]] = ()) -> DataFrame:
    """Bring batches that arrived late into the published dimension at their own time.

    ``published`` is the path of the dimension that a replay in arrival order made from
    ``existing``, and ``stored`` the as-of time of each batch it applied with the dimension stored
    after it.  From the first batch that a newer one overtook, or from ``existing`` if nothing is
    ``stored`` before it, the history is merged anew in time order under ``root``.  Rows of
    ``existing`` keep their keys, and a version that a batch opened keeps the key published
    for its ID and start.  Versions new to the published dimension are keyed after its
    largest key, by start, then ID.  The published table is replaced once all has been
    written and its keys have passed their audit.
    """
    spec, opening = ATHLETE_SPEC, [*ATHLETE_SPEC.natural_keys, VALID_FROM]
    cols = version_columns(spec)
    before = read_table(spark, published)
    start, anew = existing, snapshots
    if in_order := in_order_so_far(snapshots, stored):
        start, anew = in_order[1], snapshots.where(F.col("snapshot_ts") > ts_literal(in_order[0]))
    history = replay_snapshot_batches(spark, anew, start, root, by_time=True).select(*cols)
    by_batch = F.col(ATHLETE_KEY) > max_key(existing, ATHLETE_KEY)
    known = before.where(by_batch).select(*opening, F.col(ATHLETE_KEY).alias("_published"))
    opened = history.where(by_batch).join(known, opening, "left")
    kept = opened.where(F.col("_published").isNotNull()).withColumn(ATHLETE_KEY, F.col("_published"))
    fresh = opened.where(F.col("_published").isNull()).drop(ATHLETE_KEY)
    added = assign_keys(fresh, [VALID_FROM, *spec.natural_keys], ATHLETE_KEY, max_key(before, ATHLETE_KEY))
    given = history.where(~F.coalesce(by_batch, F.lit(False)))
    dim = union_parts(given, kept.select(*cols), added.select(*cols))
    return write_table(dim, published, check=key_audit("dim_athlete", ATHLETE_KEY))


def replay_keeping_newest(spark: SparkSession, snapshots: DataFrame, existing: DataFrame, root: str,
                          keep: int = 2) -> tuple[DataFrame, list[str]]:
    """Replay all batches, storing only the newest ``keep`` versions of the dimension.

    Returns one row per version that this run wrote (number, batch, rows, whether it is still
    stored), and the folders of superseded versions that earlier runs left.
    """
    path, written, others = f"{root}/dim_athlete", [], []

    def applied(ts, dim: DataFrame) -> None:
        written.append((ts, dim.count(), latest_version_path(spark, path)))
        others[:] = prune_versions(spark, path, keep, (folder for *_, folder in written))

    replay_snapshot_batches(spark, snapshots, existing, root, applied=applied)
    rows = [(i, ts, n, path_exists(spark, folder)) for i, (ts, n, folder) in enumerate(written, 1)]
    return spark.createDataFrame(rows, "version int, snapshot_ts timestamp_ntz, rows bigint, stored boolean"), others
