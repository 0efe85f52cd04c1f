"""Tables replaced by killed, refused and overlapping writers, and Gold published as one."""

import os

import pytest

from fixtures import DIRTY_CSV, T1, T2, lines_frame
from starforge.operators.scd import LoadTimeError
from starforge.plans import warehouse
from starforge.sources import tables
from starforge.sources.tables import (
    export_table, latest_version_path, publish, read_if_exists, read_table, stage_table, write_table,
)

GOLD = [*warehouse.DIMENSIONS, "fact_athlete_results"]


def test_write_killed_before_publishing_leaves_a_first_load(spark, scratch):
    path = f"{scratch}/t"
    stage_table(spark.range(3), path)  # never published, as after a kill
    assert read_if_exists(spark, path) is None
    os.makedirs(f"{path}/_v000001")  # an attempt that never got its marker
    assert read_if_exists(spark, path) is None
    write_table(spark.range(4), path)
    assert read_table(spark, path).count() == 4


def test_two_writers_of_the_same_version_keep_both(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)
    one, two = stage_table(spark.range(30), path), stage_table(spark.range(40), path)
    publish(spark, [one])
    with pytest.raises(ZeroDivisionError):
        stage_table(spark.range(5), path, check=lambda _: 1 / 0)
    assert read_table(spark, path).count() == 30
    publish(spark, [two])
    assert read_table(spark, path).count() == 40


def test_export_opens_with_a_plain_reader_and_may_be_empty(spark, scratch):
    rows = spark.range(6).selectExpr("id", "cast(2000 + id % 2 AS int) AS Year")
    export_table(rows, f"{scratch}/by_year", ["Year"])
    assert spark.read.parquet(f"{scratch}/by_year").where("Year = 2001").count() == 3
    empty = export_table(rows.limit(0), f"{scratch}/empty", ["Year"])
    assert empty.count() == 0 and set(empty.columns) == {"id", "Year"}
    with pytest.raises(Exception, match="DIVIDE"):
        export_table(rows.selectExpr("id DIV (id - id) AS id", "Year"), f"{scratch}/by_year", ["Year"])
    assert spark.read.parquet(f"{scratch}/by_year").count() == 6
    export_table(rows.where("Year = 2001"), f"{scratch}/by_year", ["Year"])
    assert spark.read.parquet(f"{scratch}/by_year").count() == 3
    assert sorted(n for n in os.listdir(f"{scratch}/by_year") if n.startswith("Year")) == ["Year=2001"]


def _gold(spark, layout):
    return {name: latest_version_path(spark, layout.gold(name)) for name in GOLD}


def test_gold_changes_as_one_or_not_at_all(spark, scratch, monkeypatch):
    layout = warehouse.Layout(scratch)
    lines = lines_frame(spark, {"d1.csv": DIRTY_CSV})
    warehouse.run_warehouse_load(spark, lines, scratch, T2)
    before = _gold(spark, layout)
    with pytest.raises(LoadTimeError):
        warehouse.run_warehouse_load(spark, lines, scratch, T1)  # earlier than the last load
    assert _gold(spark, layout) == before

    refused = {"dim_athlete", "dim_event", "dim_game"}
    audit = warehouse.key_audit
    for name in refused:
        def fail(_staged, name=name):
            raise warehouse.AuditError(name)

        monkeypatch.setattr(warehouse, "key_audit", lambda n, k, name=name, fail=fail: fail if n == name else audit(n, k))
        with pytest.raises(warehouse.AuditError):
            warehouse.run_warehouse_load(spark, lines, scratch, T2)
        assert _gold(spark, layout) == before
    monkeypatch.setattr(warehouse, "key_audit", audit)
    monkeypatch.setattr(warehouse.athletes, "create_fact", lambda clean, *_, **__: clean.selectExpr("0 AS medal_count").limit(1))
    with pytest.raises(warehouse.AuditError):
        warehouse.run_warehouse_load(spark, lines, scratch, T2)
    assert _gold(spark, layout) == before


def test_tables_published_together_survive_a_stop_between_any_two_steps(spark, scratch, monkeypatch):
    paths = [f"{scratch}/gold/{n}" for n in "abc"]
    sizes = lambda: [None if t is None else t.count() for t in (read_if_exists(spark, p) for p in paths)]
    steps = {name: getattr(tables, name) for name in ("_move", "_mark")}
    stage = lambda rows: [stage_table(spark.range(rows), p) for p in paths]
    for rows, before in ((3, [None] * 3), (5, [3] * 3)):
        for stop_at in range(4):  # three renames and the record
            left = [stop_at]

            def step(name, *args):
                if not left[0]:
                    raise KeyboardInterrupt
                left[0] -= 1
                return steps[name](*args)

            for name in steps:
                monkeypatch.setattr(tables, name, lambda *args, name=name: step(name, *args))
            with pytest.raises(KeyboardInterrupt):
                publish(spark, stage(rows + 1))
            assert sizes() == before
        monkeypatch.undo()
        publish(spark, stage(rows))
        assert sizes() == [rows] * 3
    with pytest.raises(ValueError, match="one folder"):
        publish(spark, [stage_table(spark.range(1), p) for p in (paths[0], f"{scratch}/silver/a")])


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)
    files = [f for f in os.listdir(latest_version_path(spark, path)) if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
