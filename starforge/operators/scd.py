"""Slowly changing dimensions: type 0 (append only), type 1 (rebuild) and type 2 (history).

Validity is load time: a version is valid on ``[valid_from, valid_to)`` and an open
version has a null ``valid_to``.  All joins are on the natural key.  A type 2 load shuffles
only the current rows and the snapshot; closed history is passed through untouched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import CURRENT_FLAG, DATE_INSERT, VALID_FROM, VALID_TO, DimensionSpec
from starforge.functions.scalars import any_differs, differs, ts_literal
from starforge.operators.keys import assign_keys, max_key
from starforge.session import checkpoint_root


# Up to so many changed keys, some 100 MB in memory, are sent to the current versions instead of
# shuffling these whole.
FEW_KEYS = 2_000_000

# Up to so many new versions, some 10 MB, are numbered by one task, which spares several small jobs.
FEW_VERSIONS = 100_000


class LoadTimeError(ValueError):
    """Raised when a load time precedes versions already in the dimension."""

    def __init__(self, load_ts, newest):
        super().__init__(f"load time {load_ts} precedes the newest valid_from {newest}")
        self.load_ts = load_ts
        self.newest = newest


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def version_columns(spec: DimensionSpec) -> list[str]:
    return spec.attributes + [spec.surrogate_key, VALID_FROM, VALID_TO, CURRENT_FLAG, DATE_INSERT]


def member_columns(spec: DimensionSpec) -> list[str]:
    return [spec.surrogate_key] + spec.attributes + [DATE_INSERT]


def current_rows(dim: DataFrame) -> DataFrame:
    """Versions whose current flag is true."""
    return dim.filter(F.col(CURRENT_FLAG))


def stamp_audit(df: DataFrame, load_ts) -> DataFrame:
    """Add the load stamp; one literal per run, so every table of a run agrees."""
    return df.withColumn(DATE_INSERT, ts_literal(as_datetime(load_ts)))


def open_versions(df: DataFrame, load_ts) -> DataFrame:
    """Mark rows as new open, current versions valid from ``load_ts``."""
    ts = ts_literal(as_datetime(load_ts))
    return df.withColumns(
        {
            VALID_FROM: ts,
            VALID_TO: F.lit(None).cast("timestamp_ntz"),
            CURRENT_FLAG: F.lit(True),
            DATE_INSERT: ts,
        }
    )


@dataclass
class Snapshot:
    """A batch reduced to one row per natural key.

    rows: accepted rows, one per key.  rejected: keys that had two different rows in the
    batch and were left out.  keys: every key in the batch with a ``rejected`` flag.
    """

    rows: DataFrame
    rejected: DataFrame
    keys: DataFrame


def snapshot_batch(
    snapshots: DataFrame,
    keys: list[str],
    attributes: list[str],
    ts_column: str | None = None,
    ts=None,
) -> Snapshot:
    """Reduce a batch to one row per key: exact repeats count once, conflicts are left out.

    A single partial aggregate per key takes the smallest and largest attribute struct;
    they are equal exactly when all rows of the key are equal, so no separate distinct
    pass and no per-key collection is needed.
    """
    df = snapshots
    if ts_column is not None:
        df = df.filter(F.col(ts_column) == ts_literal(as_datetime(ts)))
    others = [c for c in attributes if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    grouped = df.groupBy(*keys).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    grouped = grouped.withColumn("_same", F.col("_lo").eqNullSafe(F.col("_hi")))
    rows = grouped.filter(F.col("_same")).select(
        *keys, *[F.col(f"_lo.{c}").alias(c) for c in others]
    ).select(*attributes)
    rejected = grouped.filter(~F.col("_same")).select(*keys)
    return Snapshot(rows, rejected, grouped.select(*keys, (~F.col("_same")).alias("rejected")))


def _old(c: str) -> str:
    return f"_old_{c}"


def detect_changes(snapshot: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Snapshot rows paired with each current version they differ from on tracked columns.

    Output: the snapshot's attributes plus ``old_key``, the differing version's key.
    """
    keys = spec.natural_keys
    cur = current.select(
        *keys,
        *[F.col(c).alias(_old(c)) for c in spec.tracked],
        F.col(spec.surrogate_key).alias("old_key"),
    )
    diff = any_differs([(F.col(c), F.col(_old(c))) for c in spec.tracked])
    return snapshot.join(cur, keys, "inner").filter(diff).select(*spec.attributes, "old_key")


def changed_keys(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct natural keys that have at least one tracked change."""
    return changes.select(*keys).distinct()


def expire_versions(current: DataFrame, changed: DataFrame, keys: list[str], load_ts) -> DataFrame:
    """Close every current version of a changed key at ``load_ts``."""
    ts = ts_literal(as_datetime(load_ts))
    return current.join(changed, keys, "left_semi").withColumns(
        {VALID_TO: ts, CURRENT_FLAG: F.lit(False)}
    )


def unchanged_rows(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Current versions of keys without a change, including keys absent from the snapshot."""
    return current.join(changed, keys, "left_anti")


def new_versions(
    snapshot: DataFrame, to_open: DataFrame, spec: DimensionSpec, start_after: int, load_ts
) -> DataFrame:
    """Open a version with all incoming attributes for each key in ``to_open``.

    Keys continue after ``start_after`` in natural-key order, so they never collide.
    """
    rows = snapshot.join(to_open, spec.natural_keys, "left_semi")
    keyed = assign_keys(rows, spec.natural_keys, spec.surrogate_key, start_after)
    return open_versions(keyed, load_ts).select(*version_columns(spec))


def scd2_initial(snapshot: DataFrame, spec: DimensionSpec, load_ts) -> DataFrame:
    """First type 2 load: every snapshot row becomes an open version, keyed 1..N."""
    keyed = assign_keys(snapshot.select(*spec.attributes), spec.natural_keys, spec.surrogate_key)
    return open_versions(keyed, load_ts).select(*version_columns(spec))


@dataclass
class MergeResult:
    """The merged dimension and, per snapshot key, what the load decided.

    status columns: natural keys, ``has_current`` (the key had a current version) and
    ``changed`` (some current version differs on a tracked column).
    """

    dimension: DataFrame
    status: DataFrame
    start_after: int


def check_load_time(existing: DataFrame, spec: DimensionSpec, load_ts) -> int:
    """Reject a load time earlier than the newest ``valid_from``; return the largest key.

    Both facts come from one aggregate over the existing dimension.
    """
    row = existing.agg(F.max(VALID_FROM).alias("newest"), F.max(spec.surrogate_key).alias("top")).first()
    newest, top = row["newest"], row["top"]
    if newest is not None and as_datetime(load_ts) < newest:
        raise LoadTimeError(load_ts, newest)
    return int(top) if top is not None else 0


def decide_changes(snapshot: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The snapshot's attributes with ``has_current`` and ``changed`` for each of its keys.

    Of the current versions only keys and tracked values are shuffled, once each, and those of
    keys that the snapshot lacks end at the join.  A repeated key fails the job instead of
    opening several versions.
    """
    keys = spec.natural_keys
    others = [c for c in spec.attributes if c not in keys]
    repeated = F.raise_error(F.lit("snapshot holds more than one row for a natural key")).cast("boolean")
    rows = snapshot.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_new"), F.count(F.lit(1)).alias("_n"))
    rows = rows.filter(F.when(F.col("_n") > 1, repeated).otherwise(F.lit(True))).select(*keys, "_new.*")
    versions = current.select(*keys, F.struct(*spec.tracked).alias("_now"))
    has_current = F.col("_now").isNotNull()
    state = rows.join(versions, keys, "left").groupBy(*keys).agg(
        F.max(F.struct(*others)).alias("_new"), F.bool_or(has_current).alias("has_current"),
        F.bool_or(has_current & differs(F.col("_now"), F.struct(*spec.tracked))).alias("changed"),
    )
    return state.select(*keys, "_new.*", "has_current", "changed").select(*spec.attributes, "has_current", "changed")


def scd2_merge(
    existing: DataFrame, snapshot: DataFrame, spec: DimensionSpec, load_ts, start_after: int | None = None
) -> MergeResult:
    """Type 2 load of one snapshot (one row per natural key) into ``existing``.

    Per key: if every current version equals the snapshot on the tracked columns (null
    safe), nothing changes; otherwise all its current versions close at ``load_ts`` and a
    version with all snapshot attributes opens.  Keys without a current version get a
    first version.  Closed versions and keys absent from the snapshot are kept as they
    are.  Replaying the same snapshot changes nothing.  A caller that knows the largest key,
    and that no version is newer than ``load_ts``, passes it as ``start_after``, which spares a
    pass over the dimension.
    """
    keys = spec.natural_keys
    top = check_load_time(existing, spec, load_ts) if start_after is None else start_after
    ts = ts_literal(as_datetime(load_ts))
    cur = current_rows(existing)
    history = existing.filter((F.col(CURRENT_FLAG) == F.lit(False)) | F.col(CURRENT_FLAG).isNull())

    checkpoint_root(existing.sparkSession)
    decided = decide_changes(snapshot, cur, spec).checkpoint()
    to_close = decided.filter("changed").select(*keys, F.lit(True).alias("_close"))
    opening = F.col("changed") | ~F.col("has_current")
    closes, opens = decided.agg(F.count_if("changed"), F.count_if(opening)).first()
    if closes <= FEW_KEYS:
        to_close = F.broadcast(to_close)
    closing = F.coalesce(F.col("_close"), F.lit(False))
    current_out = cur.join(to_close, keys, "left").withColumns(
        {
            VALID_TO: F.when(closing, ts).otherwise(F.col(VALID_TO)),
            CURRENT_FLAG: F.when(closing, F.lit(False)).otherwise(F.col(CURRENT_FLAG)),
        }
    )
    to_open = decided.filter(opening).select(*spec.attributes).dropna(subset=keys)
    opened = open_versions(assign_keys(to_open, keys, spec.surrogate_key, top, few=opens <= FEW_VERSIONS), load_ts)
    cols = version_columns(spec)
    dimension = union_parts(history.select(*cols), current_out.select(*cols), opened.select(*cols))
    return MergeResult(dimension, decided.select(*keys, "has_current", "changed"), top)


def scd2_summary(existing: DataFrame, batch: Snapshot, merge: MergeResult, spec: DimensionSpec) -> DataFrame:
    """One row counting what a type 2 load does to each key and version."""
    keys = spec.natural_keys
    cur_counts = current_rows(existing).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_current"))
    per_key = (
        batch.keys.join(merge.status, keys, "full_outer").join(cur_counts, keys, "full_outer")
    )
    in_batch = F.col("rejected").isNotNull()
    has_cur = F.coalesce(F.col("_n_current"), F.lit(0)) > 0
    merged = in_batch & ~F.col("rejected")
    changed = merged & F.col("changed")
    return per_key.agg(
        F.count_if(in_batch).cast("long").alias("snapshot_ids"),
        F.count_if(in_batch & F.col("rejected")).cast("long").alias("rejected_ids"),
        F.count_if(merged & F.col("has_current") & ~F.col("changed")).cast("long").alias("unchanged_ids"),
        F.count_if(changed & F.col("has_current")).cast("long").alias("changed_ids"),
        F.count_if(merged & ~F.col("has_current")).cast("long").alias("new_ids"),
        F.count_if(has_cur & ~in_batch).cast("long").alias("absent_ids"),
        F.sum(F.when(changed & F.col("has_current"), F.col("_n_current")).otherwise(0)).cast("long").alias("closed_rows"),
        F.count_if(merged & (F.col("changed") | ~F.col("has_current"))).cast("long").alias("opened_rows"),
    )


def union_parts(*parts: DataFrame) -> DataFrame:
    """Bag union of dimension parts by column name (no dedupe, no shuffle)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_members(members: DataFrame, spec: DimensionSpec, load_ts, start_after: int = 0) -> DataFrame:
    """Distinct members keyed start_after+1.. in natural-key order (nulls first), stamped.

    For dimensions whose members stay few, as events and editions do.
    """
    distinct = members.select(*spec.attributes).distinct()
    keyed = assign_keys(distinct, spec.natural_keys, spec.surrogate_key, start_after, few=True)
    return stamp_audit(keyed, load_ts).select(*member_columns(spec))


def scd1_refresh(members: DataFrame, spec: DimensionSpec, load_ts) -> DataFrame:
    """Type 1 by full rebuild: prior state is ignored and keys are renumbered 1..N."""
    return build_members(members, spec, load_ts)


def scd0_initial(members: DataFrame, spec: DimensionSpec, load_ts) -> DataFrame:
    """First type 0 load: key and stamp every distinct member."""
    return build_members(members, spec, load_ts)


def new_members(members: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct members with no equal dimension row, compared null-safely on all keys."""
    m = members.select(*keys).distinct().alias("_m")
    d = dim.select(*keys).alias("_d")
    cond = [F.col(f"_m.{k}").eqNullSafe(F.col(f"_d.{k}")) for k in keys]
    return m.join(d, cond, "left_anti").select(*[F.col(f"_m.{k}").alias(k) for k in keys])


def scd0_append(existing: DataFrame, members: DataFrame, spec: DimensionSpec, load_ts) -> DataFrame:
    """Type 0 load: append unseen members after the largest key; existing rows never change.

    Appending the same members again adds nothing.
    """
    fresh = new_members(members, existing, spec.natural_keys)
    added = build_members(fresh, spec, load_ts, max_key(existing, spec.surrogate_key))
    return union_parts(existing.select(*member_columns(spec)), added)


def continue_keys(new_ids: DataFrame, spec: DimensionSpec, start_after: int) -> DataFrame:
    """Key members new to the dimension after the largest existing key, in key order."""
    return assign_keys(new_ids.select(*spec.natural_keys).distinct(), spec.natural_keys, spec.surrogate_key, start_after)
