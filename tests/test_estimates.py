"""Estimated body measures: hand-worked cases, and the error on values that were hidden."""

import pytest
from pyspark.sql import functions as F

from starforge.config import BODY_COLUMNS
from starforge.operators.estimates import estimate_measures
from starforge.plans import athletes, queries

COLUMNS = "ID bigint, Sex string, Age int, Height int, Weight int, Year int, Sport string"


def test_own_records_come_before_groups(spark):
    rows = [
        (1, "F", 20, 170, 60, 2000, "Swim"), (1, "F", None, None, None, 2004, "Swim"), (1, "F", 28, 170, 70, 2008, "Swim"),
        (1, "F", None, None, None, 2012, "Swim"),
        (2, "F", None, None, None, 2000, "Swim"),  # the mean of the sport and sex
        (3, "M", 40, 190, None, 2000, "Ski"), (4, "M", None, None, None, None, None),  # of the sex
        (5, None, None, None, None, 2000, "Swim"),  # of all
        (1, "F", None, None, None, 1900, "Swim"),  # not yet born; no less than the smallest age
    ]
    got = estimate_measures(spark.createDataFrame(rows, COLUMNS)).collect()
    values = {(r.ID, r.Year): (r.Age, r.Height, r.Weight, r.estimated) for r in got}
    every = list(BODY_COLUMNS)
    assert len(got) == len(rows)
    assert values == {
        (1, 2000): (20, 170, 60, []), (1, 2004): (24, 170, 60, every), (1, 2008): (28, 170, 70, []),
        (1, 2012): (32, 170, 70, every), (2, 2000): (24, 170, 65, every), (3, 2000): (40, 190, 65, ["Weight"]),
        (4, None): (40, 190, 65, every), (5, 2000): (29, 177, 65, every), (1, 1900): (20, 170, 60, every),
    }


def test_columns_without_records_stay_null(spark):
    got = estimate_measures(spark.createDataFrame([(1, "F", None, 170, None, 2000, "Swim")], COLUMNS)).first()
    assert (got.Age, got.Height, got.Weight, got.estimated) == (None, 170, None, [])
    assert estimate_measures(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("column", BODY_COLUMNS)
def test_error_on_hidden_values(spark, data_root, column):
    entries = athletes.prepared_entries(queries.entries(spark, f"{data_root}/sf0.001"))
    hidden = F.col(column).isNotNull() & (F.abs(F.xxhash64(*entries.columns)) % 10 == 0)
    marked = entries.withColumn("truth", F.when(hidden, F.col(column))).withColumn(column, F.when(~hidden, F.col(column)))
    mean = marked.agg(F.avg(column)).first()[0]
    got = estimate_measures(marked).where("truth IS NOT NULL").agg(
        F.avg(F.abs(F.col(column) - F.col("truth"))), F.avg(F.abs(F.col("truth") - mean)), F.count("truth")
    ).first()
    assert got[2] > 50 and got[0] <= got[1] / 2, got


def test_only_entries_with_gaps_meet_the_records_of_their_athletes(spark):
    rows = [(1, "F", 20, 170, 60, 2000, "Swim"), (1, "F", None, 170, 60, 2004, "Swim")]
    got = estimate_measures(spark.createDataFrame(rows, COLUMNS))
    branches = got._jdf.queryExecution().optimizedPlan().children()
    assert ["Join" in branches.apply(i).toString() for i in range(branches.size())] == [False, True]
    assert sorted((r.Year, r.Age, r.estimated) for r in got.collect()) == [(2000, 20, []), (2004, 20, ["Age"])]
