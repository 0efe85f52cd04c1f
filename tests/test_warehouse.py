"""End-to-end loads on the hand-built dirty delivery."""

import pytest

from fixtures import DIRTY_CSV, T1, T2, lines_frame
from starforge.plans import athletes, warehouse
from starforge.sources.tables import EmptyInputError, path_exists, read_table


def test_first_load_star_schema(spark, scratch):
    lines = lines_frame(spark, {"d1.csv": DIRTY_CSV})
    fact = warehouse.run_warehouse_load(spark, lines, scratch, T1)
    layout = warehouse.Layout(scratch)
    assert read_table(spark, layout.bronze).count() == 7
    clean = read_table(spark, layout.clean)
    assert clean.count() == 5
    by_age = {(r.ID, r.Year): (r.Age, r.Height, r.Weight) for r in clean.collect()}
    assert by_age[(1, 2004)] == (24, 170, 62)
    assert by_age[(2, 2000)][0] == 25  # mean 24.5 rounds half up
    assert by_age[(3, 2000)][1:] == (172, 67)
    assert read_table(spark, layout.silver("athlete_clean")).count() == 5
    assert read_table(spark, layout.silver("event_clean")).count() == 4
    assert read_table(spark, layout.silver("game_clean")).count() == 4

    dim_a = read_table(spark, layout.gold("dim_athlete"))
    assert sorted((r.ID, r.athlete_key, r.Age) for r in dim_a.collect()) == [(1, 1, 24), (2, 2, 25), (3, 3, 29), (4, 4, 25)]
    events = {r.event_key: (r.Event, r.Sport) for r in read_table(spark, layout.gold("dim_event")).collect()}
    assert events == {1: ("100m", "Athletics"), 2: ("100m", "Swimming"), 3: ("Jumping", "Riding"), 4: ("Slalom", "Skiing")}
    games = {r.game_key: r.City for r in read_table(spark, layout.gold("dim_game")).collect()}
    assert games == {1: "Alpha", 2: "Delta", 3: "Gamma", 4: "Beta"}
    got = sorted(tuple(r) for r in fact.select("athlete_key", "event_key", "game_key", "Medal", "medal_count").collect())
    assert got == sorted([(1, 2, 1, "Gold", 1), (1, 2, 4, "NA", 0), (2, 1, 1, "NA", 0), (3, 4, 3, "Bronze", 1),
                          (4, 3, 2, "Silver", 1)])
    assert {r.date_insert for r in fact.collect()} == {T1}


def test_rerun_of_a_finished_load_changes_nothing(spark, scratch):
    lines = lines_frame(spark, {"d1.csv": DIRTY_CSV})
    first = sorted(tuple(r) for r in warehouse.run_warehouse_load(spark, lines, scratch, T1).collect())
    layout = warehouse.Layout(scratch)
    dim_before = sorted(tuple(r) for r in read_table(spark, layout.gold("dim_athlete")).collect())
    games_before = sorted(tuple(r) for r in read_table(spark, layout.gold("dim_game")).collect())
    second = sorted(tuple(r) for r in warehouse.run_warehouse_load(spark, lines, scratch, T1).collect())
    assert first == second
    assert dim_before == sorted(tuple(r) for r in read_table(spark, layout.gold("dim_athlete")).collect())
    assert games_before == sorted(tuple(r) for r in read_table(spark, layout.gold("dim_game")).collect())


def test_empty_input_fails_before_bronze_is_written(spark, scratch):
    header_only = lines_frame(spark, {"d0.csv": DIRTY_CSV[:1], "d00.csv": [DIRTY_CSV[0], "", "  "]})
    with pytest.raises(EmptyInputError):
        warehouse.run_warehouse_load(spark, header_only, scratch, T1)
    assert not path_exists(spark, warehouse.Layout(scratch).bronze)


def test_empty_input_leaves_existing_bronze(spark, scratch):
    layout = warehouse.Layout(scratch)
    warehouse.ingest_bronze(spark, lines_frame(spark, {"d1.csv": DIRTY_CSV}), layout.bronze)
    with pytest.raises(EmptyInputError):
        warehouse.ingest_bronze(spark, lines_frame(spark, {"d2.csv": DIRTY_CSV[:1]}), layout.bronze)
    assert read_table(spark, layout.bronze).count() == 7


def test_second_load_continues_keys_and_keeps_history(spark, scratch):
    lines1 = lines_frame(spark, {"d1.csv": DIRTY_CSV})
    warehouse.run_warehouse_load(spark, lines1, scratch, T1)
    extra = DIRTY_CSV + [
        "5,Ed,M,30,180,90,Westland,WES,2004,Winter,Omega,Skiing,Slalom,Gold",
        "4,Di,F,26,165,55,Eastland,EAS,2004,Summer,Beta,Riding,Jumping,NA",
    ]
    fact = warehouse.run_warehouse_load(spark, lines_frame(spark, {"d2.csv": extra}), scratch, T2)
    layout = warehouse.Layout(scratch)
    dim = read_table(spark, layout.gold("dim_athlete"))
    keys = [r.athlete_key for r in dim.collect()]
    assert len(keys) == len(set(keys))
    current = {r.ID: r for r in dim.filter("current_flag").collect()}
    assert set(current) == {1, 2, 3, 4, 5}
    assert current[5].valid_from == T2
    games = {(r.Year, r.Season, r.City): r.game_key for r in read_table(spark, layout.gold("dim_game")).collect()}
    assert games[(2004, "Winter", "Omega")] == 5
    assert fact.count() == read_table(spark, layout.clean).count()
    assert fact.filter("athlete_key IS NULL").count() == 0
