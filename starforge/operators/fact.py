"""Fact assembly: swap natural keys for surrogate keys and add the measure.

Lookups are left joins with plain equality, so a null natural key never matches and an
entry without a member keeps a null key; the fact always has one row per entry.  Each
dimension side is first reduced to one row per natural key, which both guarantees that
and gives the planner a small side: dimensions whose size is known to be small (from file
statistics, or from runtime sizes under adaptive execution) are broadcast, and larger
ones are shuffled, with skewed entry keys split by the adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import CURRENT_FLAG, DATE_INSERT, VALID_FROM, VALID_TO
from starforge.functions.scalars import presence_count, ts_literal
from starforge.operators.scd import as_datetime
from starforge.session import checkpoint_root


def current_key_per_member(dim: DataFrame, keys: list[str], key: str) -> DataFrame:
    """One current version per member: the latest ``valid_from``, then the largest key."""
    best = (
        dim.filter(F.col(CURRENT_FLAG))
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(VALID_FROM), F.col(key))).alias("_best"))
    )
    return best.select(*keys, F.col(f"_best.{key}").alias(key))


def unique_member_keys(dim: DataFrame, keys: list[str], key: str) -> DataFrame:
    """One key per natural key (the smallest when a legacy table repeats a member)."""
    return dim.groupBy(*keys).agg(F.min(key).alias(key))


def lookup_key(df: DataFrame, members: DataFrame, on: list[str], key: str) -> DataFrame:
    """Left join ``members`` (one row per ``on``) to fetch ``key``; misses keep a null key."""
    return df.join(members.select(*on, key), on, "left")


def lookup_athlete_key(entries: DataFrame, dim_athlete: DataFrame, keys: list[str], key: str) -> DataFrame:
    """The current athlete key of each entry.

    The key map is stored before the join: Spark splits the entries of a very common athlete
    only where both sides come straight from a shuffle, not from an aggregate behind it.
    """
    checkpoint_root(entries.sparkSession)
    return lookup_key(entries, current_key_per_member(dim_athlete, keys, key).checkpoint(), keys, key)


def lookup_key_at(entries: DataFrame, dim: DataFrame, keys: list[str], key: str, at: str) -> DataFrame:
    """The key of the version that was valid at each entry's ``at`` time.

    Of several, the one that began last counts; an entry older than its member's history
    takes the first version.  A member's versions travel in one array, which grows with the
    loads that changed it, so each entry is joined to one row.
    """
    checkpoint_root(entries.sparkSession)
    history = dim.groupBy(*keys).agg(F.collect_list(F.struct(VALID_FROM, key, VALID_TO)).alias("_versions")).checkpoint()
    valid = F.filter("_versions", lambda v: (v[VALID_FROM] <= F.col(at)) & (v[VALID_TO].isNull() | (v[VALID_TO] > F.col(at))))
    found = F.coalesce(F.array_max(valid), F.array_min("_versions"))
    return entries.join(history, keys, "left").withColumn(key, found[key]).drop("_versions")


def lookup_member_key(entries: DataFrame, dim: DataFrame, keys: list[str], key: str) -> DataFrame:
    return lookup_key(entries, unique_member_keys(dim, keys, key), keys, key)


def presence_flag(df: DataFrame, medal: str = "Medal", name: str = "medal_count", no_medal: str = "NA") -> DataFrame:
    """Add a 0/1 measure: 1 when the medal is present and not the no-medal marker."""
    return df.withColumn(name, presence_count(medal, no_medal))


def build_fact(keyed_entries: DataFrame, key_columns: list[str], load_ts, medal: str = "Medal") -> DataFrame:
    """Fact rows: surrogate keys, the medal, its 0/1 count and the load stamp.

    No aggregation and no deduplication: one row per entry.
    """
    return presence_flag(keyed_entries.select(*key_columns, medal), medal).withColumn(
        DATE_INSERT, ts_literal(as_datetime(load_ts))
    )
