"""Rosters per month and version lookups by time, on small made-up histories."""

import datetime as dt

from starforge.operators import fact, trends

VERSIONS = "ID bigint, NOC string, Height int, Weight int, athlete_key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"


def day(month, d=1, year=2024):
    return dt.datetime(year, month, d)


def test_monthly_rosters_follow_moves_gaps_and_overlaps(spark):
    versions = spark.createDataFrame([
        (1, "AAA", 170, 60, 1, day(1), day(2, 10)),
        (1, "BBB", 171, None, 2, day(2, 10), None),  # another country from March on
        (2, "BBB", None, 80, 3, day(1, 15), day(2)),  # gone before any first of a month
        (3, None, 180, 90, 4, day(2), day(3)),
        (3, "AAA", 182, 92, 5, day(2), None),  # overlaps the one before; its key is larger
        (4, "AAA", 190, 95, 6, day(3, 20), None),  # begins after the last month
    ], VERSIONS)
    got = {(r.month, r.NOC): tuple(r)[2:] for r in trends.monthly_rosters(versions).collect()}
    assert got == {
        (day(1), "AAA"): (1, 0, 170.0, 60.0),
        (day(2), "AAA"): (2, 0, 176.0, 76.0),
        (day(3), "AAA"): (1, 0, 182.0, 92.0),
        (day(3), "BBB"): (1, 1, 171.0, None),
    }


def test_monthly_rosters_of_an_empty_history(spark):
    assert trends.monthly_rosters(spark.createDataFrame([], VERSIONS)).count() == 0


def test_key_at_takes_the_version_valid_then(spark):
    versions = spark.createDataFrame([
        (1, "AAA", None, None, 1, day(2), day(3)),
        (1, "BBB", None, None, 2, day(3), None),
        (1, "BBB", None, None, 3, day(4), None),
    ], VERSIONS)
    entries = spark.createDataFrame(
        [(1, day(1)), (1, day(2)), (1, day(3)), (1, day(5)), (1, day(5)), (2, day(3))], "ID bigint, delivered timestamp_ntz"
    )
    keyed = fact.lookup_key_at(entries, versions, ["ID"], "athlete_key", "delivered")
    assert sorted((r.ID, r.delivered.month, r.athlete_key or 0) for r in keyed.collect()) == [
        (1, 1, 1), (1, 2, 1), (1, 3, 2), (1, 5, 3), (1, 5, 3), (2, 3, 0)
    ]
