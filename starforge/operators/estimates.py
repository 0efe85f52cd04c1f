"""Estimates of missing ages, heights and weights, learnt from the recorded ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.config import BODY_COLUMNS
from starforge.functions.scalars import round_half_up_int
from starforge.session import checkpoint_root

BORN = "_born"
GROUPS = [["Sport", "Sex"], ["Sex"]]


def estimate_measures(entries: DataFrame) -> DataFrame:
    """Fill missing Age, Height and Weight, and name the filled ones of each row in ``estimated``.

    The athlete's own record from the nearest edition comes first; an age follows from the year
    of birth that it implies.  Athletes without a record get the mean of their sport and sex, then
    of their sex, then of all.  Estimates stay between the smallest and largest recorded value; a
    column without recorded values stays null.  ``entries`` are cleansed, with gaps as null.

    An athlete's records travel as one short array, with one element per edition, and only to
    entries with a gap; the others are passed on as they are.
    """
    checkpoint_root(entries.sparkSession)
    entries = entries.checkpoint()
    means = [F.avg(c).alias(c) for c in BODY_COLUMNS]
    born = F.col("Year").cast("long") - F.col("Age")
    editions = entries.withColumn(BORN, born).groupBy("ID", "Year").agg(*means, F.avg(BORN).alias(BORN))
    own = editions.groupBy("ID").agg(F.collect_list(F.struct("Year", BORN, *BODY_COLUMNS)).alias("_own")).checkpoint()
    limits = [f(c).alias(f"{c}_{name}") for c in BODY_COLUMNS for name, f in (("min", F.min), ("max", F.max))]
    overall = entries.agg(F.struct(*means, *limits).alias("all")).scalar()

    has_gap = F.array_contains(F.array(*[F.col(c).isNull() for c in BODY_COLUMNS]), True)
    known = entries.where(has_gap).join(own, "ID", "left")
    for i, group in enumerate(GROUPS):
        known = known.join(entries.groupBy(*group).agg(F.struct(*means).alias(f"_group{i}")), group, "left")

    def nearest(column: str) -> Column:
        recorded = F.filter("_own", lambda v: v[column].isNotNull())
        by_distance = F.transform(recorded, lambda v: F.struct(F.abs(v["Year"] - F.col("Year")).alias("years"), v[column].alias("value")))
        return F.array_min(by_distance)["value"]

    def estimate(column: str) -> Column:
        personal = F.col("Year") - nearest(BORN) if column == "Age" else nearest(column)
        value = F.coalesce(personal, *[F.col(f"_group{i}")[column] for i in range(len(GROUPS))], overall[column])
        inside = F.greatest(F.least(value, overall[f"{column}_max"]), overall[f"{column}_min"])
        return F.coalesce(F.col(column), round_half_up_int(inside))

    gaps = F.array_compact(F.array(*[F.when(F.col(c).isNull() & overall[c].isNotNull(), F.lit(c)) for c in BODY_COLUMNS]))
    filled = known.withColumn("estimated", gaps).withColumns({c: estimate(c) for c in BODY_COLUMNS})
    complete = entries.where(~has_gap).withColumn("estimated", F.array().cast("array<string>"))
    return complete.unionByName(filled.select(*complete.columns))
