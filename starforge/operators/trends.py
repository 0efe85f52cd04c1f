"""Reports that follow countries and athletes over editions and months.

Entries and versions are first reduced to one row per country or athlete and edition or
month, so the windows below see short partitions whatever share of the rows one ID holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import ATHLETE_KEY, GAME_COLUMNS, VALID_FROM, VALID_TO
from starforge.functions.scalars import differs
from starforge.operators.reports import MEDAL_COLOURS


def alltime_standings(clean: DataFrame) -> DataFrame:
    """Gold, silver and bronze of each country up to and including each edition, ranked.

    A medal counts once however many members of a team hold an entry for it.  A country is
    listed from its first medal on, also after editions in which it won nothing: each of its
    medal editions is spread over the editions up to its next one.
    """
    dated = clean.where(F.col("Year").isNotNull() & F.col("Season").isNotNull())
    in_order = Window.orderBy("Year", "Season")  # one row per edition
    editions = dated.select("Year", "Season").distinct().select(
        "Year", "Season", F.row_number().over(in_order).alias("_n"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_last")
    )
    colours = [c.lower() for c in MEDAL_COLOURS]
    medals = dated.where(F.col("Medal").isin(*MEDAL_COLOURS)).select(
        *GAME_COLUMNS, "Sport", "Event", "Team", "NOC", "Medal"
    ).distinct()
    won = medals.groupBy("Year", "Season", "NOC").agg(
        *[F.count_if(F.col("Medal") == c).alias(c.lower()) for c in MEDAL_COLOURS]
    ).join(editions, ["Year", "Season"])
    country = Window.partitionBy("NOC").orderBy("_n")
    until = F.coalesce(F.lead("_n").over(country) - 1, F.col("_last")).cast("int")
    totals = won.select("NOC", *[F.sum(c).over(country).alias(c) for c in colours], F.sequence("_n", until).alias("_n"))
    standings = totals.withColumn("_n", F.explode("_n")).join(editions.drop("_last"), "_n")
    best_first = Window.partitionBy("Year", "Season").orderBy(*map(F.desc, colours))
    return standings.select("Year", "Season", "NOC", *colours, F.rank().over(best_first).alias("rank"))


def return_cohorts(entries: DataFrame) -> DataFrame:
    """Athletes of each debut year that took part in each later year, per season.

    Needs ID, Season and Year only; repeated entries do not matter.
    """
    took_part = entries.select("ID", "Season", "Year").dropna().distinct()
    debuts = took_part.withColumn("debut_year", F.min("Year").over(Window.partitionBy("ID", "Season")))
    counts = debuts.groupBy("Season", "debut_year", "Year").agg(F.count(F.lit(1)).alias("athletes"))
    debutants = F.max(F.when(F.col("Year") == F.col("debut_year"), F.col("athletes"))).over(
        Window.partitionBy("Season", "debut_year")
    )
    return counts.withColumn("debutants", debutants).withColumn("share", F.col("athletes") / F.col("debutants"))


def monthly_rosters(versions: DataFrame) -> DataFrame:
    """Athletes per country at the start of each month, from the type 2 history.

    Months run from the earliest to the latest ``valid_from``.  Where versions of an athlete
    overlap, the latest one counts.  ``moved_in`` counts athletes who belonged to another
    country a month before.  Versions are brought together by athlete before they are spread over
    their months, so the many rows of the months are not shuffled.
    """
    def month_from(ts: F.Column) -> F.Column:
        """The first start of a month that is not before ``ts``."""
        start = F.date_trunc("month", ts).cast("timestamp_ntz")
        return F.when(start == ts, start).otherwise(start + F.expr("INTERVAL 1 MONTH"))

    newest = versions.agg(F.max(VALID_FROM))
    end = F.least(F.col(VALID_TO) - F.expr("INTERVAL 1 MICROSECOND"), newest.scalar())
    spans = versions.where(F.col("ID").isNotNull()).select(
        "ID", VALID_FROM, ATHLETE_KEY, "NOC", "Height", "Weight", month_from(F.col(VALID_FROM)).alias("_from"), end.alias("_to")
    ).where("_from <= _to").repartition("ID")
    monthly = spans.withColumn("month", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))))
    latest = monthly.groupBy("ID", "month").agg(
        F.max(F.struct(VALID_FROM, ATHLETE_KEY, "NOC", "Height", "Weight")).alias("_v")
    ).select("ID", "month", "_v.NOC", "_v.Height", "_v.Weight")
    by_month = Window.partitionBy("ID").orderBy("month")
    before = F.lag(F.struct("month", "NOC")).over(by_month)
    moved = (before["month"] + F.expr("INTERVAL 1 MONTH") == F.col("month")) & differs(before["NOC"], F.col("NOC"))
    return latest.withColumn("_moved", moved).groupBy("month", "NOC").agg(
        F.count(F.lit(1)).alias("athletes"), F.count_if("_moved").alias("moved_in"),
        F.avg("Height").alias("mean_height"), F.avg("Weight").alias("mean_weight"),
    )


def programme_runs(entries: DataFrame) -> DataFrame:
    """Unbroken runs of editions in which each event was held, with the athletes of each run.

    Each season has its own sequence of editions.  ``missed`` counts those between a run and the
    one before it.  Needs ID, Sport, Event, Season and Year only, reads entries in which all five
    are given, and repeated entries do not matter.
    """
    event = ["Sport", "Event", "Season"]
    took_part = entries.select(*event, "Year", "ID").dropna().distinct()
    held = took_part.select(*event, "Year").distinct()
    editions = held.select("Season", "Year").distinct().withColumn(
        "_n", F.row_number().over(Window.partitionBy("Season").orderBy("Year"))
    )
    # within a run, the edition's number and the event's own count grow together
    in_order = Window.partitionBy(*event).orderBy("_n")
    numbered = held.join(editions, ["Season", "Year"]).withColumn("_run", F.col("_n") - F.row_number().over(in_order))
    runs = took_part.join(numbered, [*event, "Year"]).groupBy(*event, "_run").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        F.min("_n").alias("_from"), F.max("_n").alias("_to"), F.count_distinct("ID").alias("athletes"),
    )
    previous = F.lag("_to").over(Window.partitionBy(*event).orderBy("_from"))
    return runs.select(
        *event, "first_year", "last_year", (F.col("_to") - F.col("_from") + 1).cast("long").alias("editions"),
        (F.col("_from") - previous - 1).cast("long").alias("missed"), "athletes",
    )
