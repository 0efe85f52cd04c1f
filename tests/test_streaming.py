"""Streaming jobs on small hand-built deliveries, with stops and restarts between arrivals."""

import datetime as dt

from fixtures import ENTRY_SCHEMA
from starforge.streaming import entries as entry_stream

DAY1, DAY2, DAY3 = (dt.datetime(2024, 1, d, 6) for d in (1, 2, 3))

# Deliveries made up for the test: repeats within a day, a re-delivery two days later,
# a null ID, and two rows that differ only in the country code's case.
ROW_A = (1, "Ada", "F", "20", "170", "60", "N", "nor", 2000, "Summer", "Alpha", "Swim", "100m", "Gold")
ROW_A_UPPER = ROW_A[:7] + ("NOR",) + ROW_A[8:]
ROW_B = (2, "Bo", "M", "NA", "181", None, "S", "SOU", 2000, "Summer", "Alpha", "Run", "100m", None)
ROW_C = (None, "Nobody", "M", "99", "250", "200", "X", "XXX", 2000, "Summer", "Alpha", "Swim", "100m", "Gold")
ROW_D = (3, "Cy", "M", "29", "NA", "NA", "E", "EAS", 1996, "Winter", "Gamma", "Ski", "Slalom", "Bronze")

DELIVERIES = [
    (DAY1, [ROW_A, ROW_A, ROW_B, ROW_C]),
    (DAY2, [ROW_A_UPPER, ROW_D]),
    (DAY3, [ROW_A, ROW_B, ROW_D]),
]


def land(spark, landing, day, rows):
    df = spark.createDataFrame([r + (day,) for r in rows], ENTRY_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(landing)


def run_stream(spark, root, splits):
    landing = f"{root}/landing"
    layout = entry_stream.EntryStreamLayout(f"{root}/out")
    for part in splits:
        for day, rows in part:
            land(spark, landing, day, rows)
        entry_stream.start_entry_stream(spark, landing, ENTRY_SCHEMA, layout, max_files_per_trigger=1).awaitTermination()
    return layout


def expected_distinct():
    first = {}
    for day, rows in DELIVERIES:
        for r in rows:
            first.setdefault(r, day)
    return sorted((r + (d,) for r, d in first.items()), key=repr)


def test_dedupe_and_tally_do_not_depend_on_splits(spark, scratch):
    results = []
    for i, splits in enumerate([[DELIVERIES], [DELIVERIES[:1], DELIVERIES[1:]], [[d] for d in DELIVERIES]]):
        layout = run_stream(spark, f"{scratch}/run{i}", splits)
        distinct = sorted((tuple(r) for r in entry_stream.distinct_entries(spark, layout).collect()), key=repr)
        tally = sorted(tuple(r) for r in entry_stream.current_tally(spark, layout).collect())
        results.append((distinct, tally))
    assert results[0][0] == expected_distinct()
    assert results[0][1] == [("EAS", 1996, 1, 1), ("NOR", 2000, 2, 2), ("SOU", 2000, 1, 0)]
    assert results[0] == results[1] == results[2]


def test_replayed_batch_writes_nothing_twice(spark, scratch):
    layout = run_stream(spark, scratch, [DELIVERIES[:2]])
    handler = entry_stream.process_entry_batch(layout)
    earlier, now = dt.datetime(2024, 1, 2, 7), dt.datetime(2024, 1, 3, 7)
    row_e = (5, "Ed", "M", "30", "180", "90", "W", "WES", 2004, "Winter", "Omega", "Ski", "Slalom", "Gold")
    # touched rows of one micro-batch: three seen before, one new
    touched = spark.createDataFrame(
        [r + (DAY1, earlier, now) for r in (ROW_A, ROW_B, ROW_D)] + [row_e + (DAY3, now, now)],
        ENTRY_SCHEMA.replace("load_date timestamp_ntz", "first_load timestamp_ntz")
        + ", _first_batch timestamp, _last_batch timestamp",
    )
    handler(touched, 7)
    handler(touched, 7)
    distinct = entry_stream.distinct_entries(spark, layout)
    assert distinct.count() == len(expected_distinct()) + 1
    tally = {(r.NOC, r.Year): (r.entries, r.medals) for r in entry_stream.current_tally(spark, layout).collect()}
    assert tally[("WES", 2004)] == (1, 1)


def test_entry_stream_keeps_no_state_in_memory(spark, scratch):
    land(spark, f"{scratch}/landing", *DELIVERIES[0])
    layout = entry_stream.EntryStreamLayout(f"{scratch}/out")
    query = entry_stream.start_entry_stream(spark, f"{scratch}/landing", ENTRY_SCHEMA, layout)
    query.awaitTermination()
    assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)


def test_rows_alike_but_for_nulls_and_neighbours_are_all_stored(spark, scratch):
    # values made up for the test
    rows = [("ab", None), (None, "ab"), ("a", "b"), ("", "ab"), ("-", None), (None, None), ("1:a", ""), ("", "")]
    batch = spark.createDataFrame([r + (DAY1,) for r in rows], "x string, y string, first_load timestamp_ntz")
    first = entry_stream.store_new_rows(batch.limit(4), f"{scratch}/rows", 0, ["x", "y"])
    later = entry_stream.store_new_rows(batch.union(batch), f"{scratch}/rows", 1, ["x", "y"])
    assert first.count() == 4
    assert sorted((tuple(r) for r in first.union(later).select("x", "y").collect()), key=repr) == sorted(rows, key=repr)


def test_arrived_rows_are_not_sorted_where_they_are_read(spark):
    batch = spark.createDataFrame([ROW_A + (DAY1,)], ENTRY_SCHEMA).withColumnRenamed("load_date", "first_load")
    plan = entry_stream.distinct_rows(batch)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    assert not any(step in plan.split("Exchange", 1)[1] for step in ("Sort", "Aggregate"))
