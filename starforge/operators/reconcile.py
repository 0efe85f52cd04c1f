"""Checks of results against each other and against the master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import EVENT_COLUMNS, GAME_COLUMNS, LATEST_PROFILE_ORDER, NO_MEDAL
from starforge.functions.scalars import is_medal

RESULT_COLUMNS = ["ID", *GAME_COLUMNS, *reversed(EVENT_COLUMNS)]
DETAIL_COLUMNS = ["Name", "Sex", "Age", "Height", "Weight", "Team", "NOC", "Medal"]
MASTER_COLUMNS = ["Name", "Sex", "Team", "NOC"]


def _names_where(conditions: dict[str, F.Column]) -> F.Column:
    """The names whose condition holds, in order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in conditions.items()]))


def entry_grain_conflicts(clean: DataFrame) -> DataFrame:
    """Results with more than one entry, and the columns in which their entries differ."""
    def varies(c: str) -> F.Column:
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return some_null | (F.min(c) != F.max(c))

    return clean.groupBy(*RESULT_COLUMNS).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_medal("Medal", NO_MEDAL)).alias("medals"),
        _names_where({c: varies(c) for c in DETAIL_COLUMNS}).alias("differs"),
    ).where(F.col("entries") > 1)


def reconcile_athletes(clean: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Athletes that only the results or only the master data know, or that the two describe
    differently.

    The latest profile in the results is held against all rows of the athlete's newest
    master-data batch; a column differs if its value is in none of them.
    """
    results = clean.groupBy("ID").agg(
        F.count(F.lit(1)).alias("entries"), F.max(F.struct(*LATEST_PROFILE_ORDER)).alias("_profile")
    )
    newest = F.max("snapshot_ts").over(Window.partitionBy("ID"))
    master = snapshots.withColumn("_newest", newest).where("snapshot_ts = _newest").select(
        "ID", F.struct(*MASTER_COLUMNS).alias("_master")
    )
    matches = {c: F.bool_or(F.col(f"_profile.{c}").eqNullSafe(F.col(f"_master.{c}"))) for c in MASTER_COLUMNS}
    compared = results.join(master, "ID", "full_outer").groupBy("ID").agg(
        F.max("entries").alias("entries"), F.count("_master").alias("_rows"),
        _names_where({c: ~m for c, m in matches.items()}).alias("differs"),
    )
    status = (
        F.when(F.col("entries").isNull(), "master_only").when(F.col("_rows") == 0, "results_only")
        .when(F.size("differs") > 0, "differs")
    )
    return compared.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "ID", "status", F.when(F.col("status") == "differs", F.col("differs")).otherwise(F.array().cast("array<string>")).alias("differs"),
        F.coalesce("entries", F.lit(0)).alias("entries"),
    )
