"""Profile changes and imputation fills kept by streams, on made-up deliveries split in different ways."""

import datetime as dt

import pytest

from fixtures import ENTRY_SCHEMA
from starforge.streaming.fills import current_fills, start_fill_stream
from starforge.streaming.profiles import profile_changes, start_profile_stream

DAYS = [dt.datetime(2024, 1, d, 6) for d in (1, 2, 3, 4)]


def entry(athlete, year, age, noc="nor", event="100m"):
    return (athlete, "Ada", "F", age, "170", "NA", "North", noc, year, "Summer", "Alpha", "Swim", event, "Gold")


# Each delivery comes in two files.  On day 2 the first file changes athlete 1 and the second,
# with a later edition, takes the change back.  Day 3 repeats earlier rows only.
FILES = [
    (DAYS[0], [entry(1, 2000, "20"), entry(2, 2000, "NA")]),
    (DAYS[0], [entry(None, 2000, "90"), entry(1, 2000, "20")]),
    (DAYS[1], [entry(1, 2004, "24")]),
    (DAYS[1], [entry(1, 2008, "20")]),
    (DAYS[2], [entry(1, 2000, "20")]),
    (DAYS[2], [entry(None, 2000, "90")]),
    (DAYS[3], [entry(2, 1996, "50"), entry(1, 2012, "32", "SOU")]),
    (DAYS[3], [entry(3, 2012, None)]),
]


def run(spark, root, start, stops, **options):
    """Land the files, run the stream after each index in ``stops``, and once more at the end."""
    for i, (day, rows) in enumerate(FILES):
        spark.createDataFrame([r + (day,) for r in rows], ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if i in stops:
            start(spark, f"{root}/in", ENTRY_SCHEMA, f"{root}/out", **options).awaitTermination()
    start(spark, f"{root}/in", ENTRY_SCHEMA, f"{root}/out", **options).awaitTermination()


@pytest.mark.parametrize("stops", [(), (1, 3, 5), (2, 6)])
def test_profile_feed_holds_each_change_once(spark, scratch, stops):
    run(spark, scratch, start_profile_stream, stops)
    got = sorted((r.ID, r.load_date, r.Age, r.NOC, r.change) for r in profile_changes(spark, scratch + "/out").collect())
    assert got == [
        (1, DAYS[0], 20, "NOR", "first"), (1, DAYS[3], 32, "SOU", "changed"),
        (2, DAYS[0], None, "NOR", "first"), (3, DAYS[3], None, "NOR", "first"),
    ]


@pytest.mark.parametrize("stops", [(), (1, 3, 5), (2, 6)])
def test_fills_follow_the_deliveries(spark, scratch, stops):
    run(spark, scratch, start_fill_stream, stops)
    ages = current_fills(spark, scratch + "/out").where("column_name = 'Age'").orderBy("load_date")
    assert [tuple(r)[2:] for r in ages.collect()] == [
        (1, 1, 20.0, 20, 0),
        (3, 1, 64 / 3, 21, 1),
        (3, 1, 64 / 3, 21, 0),  # brought only repeats
        (5, 2, 146 / 5, 29, 2),
    ]
    weights = current_fills(spark, scratch + "/out").where("column_name = 'Weight'").orderBy("load_date").collect()
    assert [tuple(r)[2:] for r in weights][-1] == (0, 7, None, None, 0)


def test_fill_stream_keeps_no_state_in_memory(spark, scratch):
    spark.createDataFrame([entry(1, 2000, "20") + (DAYS[0],)], ENTRY_SCHEMA).write.parquet(f"{scratch}/in")
    query = start_fill_stream(spark, f"{scratch}/in", ENTRY_SCHEMA, f"{scratch}/out")
    query.awaitTermination()
    assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)


def test_late_deliveries_of_one_micro_batch_restate_a_profile_once(spark, scratch):
    out = [scratch + "/in", ENTRY_SCHEMA, scratch + "/out"]
    for arrival in ([(DAYS[2], 2000, "20")], [(DAYS[0], 2004, "24"), (DAYS[1], 2008, "28"), (DAYS[3], 2008, "28")]):
        rows = [entry(1, year, age) + (day,) for day, year, age in arrival]
        spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(out[0])
        start_profile_stream(spark, *out).awaitTermination()
    assert [(r.load_date, r.Age, r.change) for r in profile_changes(spark, out[2]).collect()] == [(DAYS[2], 28, "first")]
    stored = spark.read.parquet(f"{out[2]}/changes").where("batch_id = 1 AND in_feed")
    assert [r.load_date for r in stored.collect()] == [DAYS[2]]
