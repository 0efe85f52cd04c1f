"""From delivered lines to fact rows, so that published figures can be followed to their source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import (
    ATHLETE_KEY, BRONZE_SCHEMA, ENTRY_COLUMNS, EVENT_COLUMNS, EVENT_KEY, GAME_COLUMNS, GAME_KEY,
)
from starforge.functions.scalars import presence_count
from starforge.operators.fact import lookup_athlete_key, lookup_member_key
from starforge.sources.csv_lines import is_blank, read_csv_lines

LINE = ["file_name", "line_no"]


def trace_lines(lines: DataFrame, dim_athlete: DataFrame, dim_event: DataFrame, dim_game: DataFrame) -> DataFrame:
    """One row per line: what became of it, the line kept in its place, and that one's fact row.

    ``status`` is header, blank, no_id (also for lines of a file without a header), repeat of an
    earlier line, or loaded.  Of equal lines the first by file and number is kept.  Cleansing
    changes none of the columns that keys are looked up by, so the lines as read find the keys.
    """
    rows = read_csv_lines(lines, BRONZE_SCHEMA, source_col="file_name", number_col="line_no").where(F.col("ID").isNotNull())
    kept = rows.groupBy(*ENTRY_COLUMNS).agg(F.min(F.struct(*LINE)).alias("_kept"))
    keyed = lookup_member_key(kept, dim_game, GAME_COLUMNS, GAME_KEY)
    keyed = lookup_member_key(keyed, dim_event, EVENT_COLUMNS, EVENT_KEY)
    keyed = lookup_athlete_key(keyed, dim_athlete, ["ID"], ATHLETE_KEY)
    keyed = keyed.withColumn("medal_count", presence_count("Medal"))

    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ENTRY_COLUMNS])
    found = ["_kept", ATHLETE_KEY, EVENT_KEY, GAME_KEY, "medal_count"]
    traced = rows.alias("r").join(keyed.alias("k"), same).select(*[f"r.{c}" for c in LINE], *[f"k.{c}" for c in found])

    status = (
        F.when(F.col("line_no") == 1, "header").when(is_blank(F.col("line")), "blank").when(F.col("_kept").isNull(), "no_id")
        .when(F.col("_kept") == F.struct(*LINE), "loaded").otherwise("repeat")
    )
    return lines.join(traced, LINE, "left").select(
        *LINE, status.alias("status"), F.col("_kept.file_name").alias("kept_file"), F.col("_kept.line_no").alias("kept_line"),
        *found[1:],
    )
