"""Delivered lines followed to the fact, on small made-up files."""

from fixtures import DIRTY_CSV, T1, lines_frame
from starforge.plans import trace, warehouse

AGAIN = [DIRTY_CSV[0], DIRTY_CSV[4], "  ", "9,New,F,30,170,60,Northland,NOR,2004,Summer,Beta,Swimming,100m,Gold"]


def test_every_line_leads_to_its_fact_row(spark, scratch):
    lines = lines_frame(spark, {"a.csv": DIRTY_CSV, "b.csv": AGAIN})
    fact = warehouse.run_warehouse_load(spark, lines, scratch, T1)
    dims = [warehouse.gold_table(spark, scratch, d) for d in warehouse.DIMENSIONS]
    rows = trace.trace_lines(lines, *dims).orderBy("file_name", "line_no").collect()
    assert [(r.status, r.kept_file, r.kept_line) for r in rows] == [
        ("header", None, None), ("loaded", "a.csv", 2), ("repeat", "a.csv", 2), ("loaded", "a.csv", 4), ("loaded", "a.csv", 5),
        ("loaded", "a.csv", 6), ("loaded", "a.csv", 7), ("no_id", None, None),
        ("header", None, None), ("repeat", "a.csv", 5), ("blank", None, None), ("loaded", "b.csv", 4),
    ]
    keys = ["athlete_key", "event_key", "game_key", "medal_count"]
    loaded = sorted(tuple(r[k] for k in keys) for r in rows if r.status == "loaded")
    assert loaded == sorted(tuple(r[k] for k in keys) for r in fact.collect())
    first, repeat = rows[1], rows[2]
    assert [first[k] for k in keys] == [repeat[k] for k in keys]
    assert all(r[k] is None for r in rows if r.kept_file is None for k in keys)
