"""Releases of several tables, and the type 2 history that rewrites only what changes."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.config import ATHLETE_SPEC
from starforge.operators import scd
from starforge.plans import athletes, release, warehouse
from starforge.plans.fact_years import refresh_fact_years
from starforge.plans.history import History
from starforge.sources.releases import Releases

PROFILE = "ID long, Name string, Sex string, Age int, Height int, Weight int, Team string, NOC string"


def files(root):
    return {os.path.join(d, n) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_release_changes_all_tables_at_once_and_prunes_its_own(spark, scratch):
    first = Releases(spark, scratch)
    oldest = first.write(spark.range(3), "a")
    first.publish({"a": [oldest], "b": [first.write(spark.range(4), "b")]})
    run = Releases(spark, scratch)
    a, more = run.write(spark.range(5), "a"), run.write(spark.range(5, 7), "a")
    assert run.read("a").count() == 3  # written, not published
    run.publish({"a": [a, more]})
    assert run.read("a").count() == 7 and run.read("b").count() == 4
    assert spark.read.parquet(*run.folders("a")).count() == 7
    run.publish({"a": [run.write(spark.range(1), "a")]})
    assert run.prune(keep=2) == [oldest] and os.path.exists(f"{scratch}/{a}")
    assert run.prune(keep=1) == [oldest]  # the first run's table stays for its owner
    assert not os.path.exists(f"{scratch}/{a}") and not os.path.exists(f"{scratch}/{more}")
    with pytest.raises(ValueError):
        run.prune(0)


def test_only_changed_years_of_the_fact_are_replaced(spark, scratch):
    def fact(rows):
        return spark.createDataFrame(rows, "athlete_key long, Medal string, Year int").withColumn("date_insert", F.lit(None).cast("timestamp_ntz"))

    store = Releases(spark, scratch)
    rows = [(1, "Gold", 2000), (1, "Gold", 2000), (2, "NA", 2004), (None, "NA", None), (3, "NA", 1996)]
    assert refresh_fact_years(store, fact(rows), "2024-01-01") == ["1996", "2000", "2004", "none"]
    before = {f.rsplit("=", 1)[1]: f for f in store.folders("fact_by_year")}
    assert refresh_fact_years(store, fact(rows[::-1]), "2024-01-02") == []
    # one repetition less, a year gone, a key found, a year as it was
    later = [(1, "Gold", 2000), (2, "NA", 2004), (7, "NA", None)]
    assert refresh_fact_years(store, fact(later), "2024-01-03") == ["2000", "none"]
    after = {f.rsplit("=", 1)[1]: f for f in store.folders("fact_by_year")}
    assert set(after) == {"2000", "2004", "none"} and after["2004"] == before["2004"] and after["2000"] != before["2000"]
    got = sorted(((r.athlete_key, r.Medal, r.Year, r.date_insert.day) for r in store.read("fact_by_year").collect()), key=repr)
    assert got == sorted([(1, "Gold", 2000, 3), (2, "NA", 2004, 1), (7, "NA", None, 3)], key=repr)


def test_fact_is_computed_once_for_a_refresh(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def medal(value):
        computed.add(1)
        return value

    rows = spark.createDataFrame([(1, "Gold", 2000), (2, "NA", 2004), (3, "NA", None)], "athlete_key long, Medal string, Year int")
    store = Releases(spark, scratch)
    refresh_fact_years(store, rows.withColumn("Medal", medal("Medal")), "2024-01-01")
    assert computed.value == 3 and store.read("fact_by_year").count() == 3
    assert len(os.listdir(f"{scratch}/fact_by_year")) == 1  # only what the release names


def test_history_equals_whole_merge_and_keeps_untouched_files(spark, scratch):
    def snapshot(rows):
        return spark.createDataFrame(rows, PROFILE)

    people = [(i, f"n{i}", "F", 20, 170, 60, "T", "AAA") for i in range(400)]
    whole = scd.scd2_initial(snapshot(people), ATHLETE_SPEC, "2024-01-01")
    history = History(Releases(spark, scratch), "athletes", ATHLETE_SPEC, buckets=8)
    history.begin(whole)
    loads = [
        ("2024-01-02", [(5, "n5", "F", 21, 170, 60, "T", "AAA"), (6, "n6", "F", 20, 170, 60, "T", "AAA"), (900, "new", "M", *people[0][3:])]),
        ("2024-01-03", [(5, "n5", "F", 21, None, 60, "T", "AAA")]),
        ("2024-01-04", [(5, "n5", "F", 21, None, 60, "T", "AAA")]),
    ]
    for ts, rows in loads:
        before = files(scratch)
        touched = history.merge(snapshot(rows), ts)
        whole = scd.scd2_merge(whole, snapshot(rows), ATHLETE_SPEC, ts).dimension.checkpoint()
        got, expected = history.read(), whole.select(*scd.version_columns(ATHLETE_SPEC))
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
        assert before <= files(scratch) and len(touched) <= len(rows)
        live = {f.replace("file:", "") for f in history.store.folders(history.current)}
        assert sum(any(f.startswith(d) for d in live) for f in before) >= 8 - len(touched)
    assert touched == []  # the last load brings nothing new
    with pytest.raises(scd.LoadTimeError):
        history.merge(snapshot(people[:1]), "2023-01-01")


def test_gold_release_is_whole_or_refused(spark, scratch):
    rows = [(1, "Ada", "F", 20, 170, 60, "N", "NOR", 2000, "Summer", "Alpha", "Swim", "100m", "Gold"),
            (2, "Bo", "M", 25, 180, 80, "S", "SOU", 2000, "Summer", "Alpha", "Run", "100m", "NA")]
    columns = PROFILE + ", Year int, Season string, City string, Sport string, Event string, Medal string"
    clean = spark.createDataFrame(rows, columns)
    store = release.publish_gold(spark, clean, {}, scratch, "2024-01-01")
    summary = {r.table_name: (r.rows, r.new_rows) for r in release.release_summary(store, "2024-01-01").collect()}
    assert summary == {"dim_athlete": (2, 2), "dim_event": (2, 2), "dim_game": (1, 1), "fact": (2, 2)}
    published, stored = store.tables(), files(scratch)
    with pytest.MonkeyPatch.context() as m:
        m.setattr(athletes, "create_fact", lambda c, a, e, g, ts: _fact_without_dimension(c, ts))
        with pytest.raises(warehouse.AuditError, match="fact has 1 rows.*event_key that dim_event lacks"):
            release.publish_gold(spark, clean, {}, scratch, "2024-01-02")
    assert store.tables() == published and files(scratch) == stored
    again = release.publish_gold(spark, clean, {}, scratch, "2024-01-03")
    changed = {r.table_name: r.new_rows for r in release.release_summary(again, "2024-01-03").collect()}
    assert changed == {"dim_athlete": 0, "dim_event": 2, "dim_game": 0, "fact": 2}


def _fact_without_dimension(clean, load_ts):
    return clean.limit(1).select(
        *(F.lit(k).cast("long").alias(c) for k, c in ((1, "athlete_key"), (77, "event_key"), (1, "game_key"))), "Medal")
