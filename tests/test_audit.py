"""Audits on a hand-built dimension with one defect of each kind (all values made up)."""

import datetime as dt

from starforge.operators import audit, reports

T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
SCHEMA = ("ID bigint, Name string, Sex string, Age int, Height int, Weight int, Team string, NOC string, "
          "athlete_key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, current_flag boolean, "
          "date_insert timestamp_ntz")
ROWS = [
    (1, "Ada", "F", 20, 170, 60, "N", "NOR", 1, T1, T2, False, T1),
    (1, "Ada", "F", 21, 170, 60, "N", "NOR", 2, T2, None, True, T2),
    (2, None, "M", 25, 180, 80, "S", "SOU", 3, T1, None, True, T1),       # null Name
    (3, "Cy", "FF", 29, None, 70, "E", "EAS", 4, T1, None, True, T1),     # Sex too long
    (3, "Cy", "FF", 30, None, 70, "E", "EAS", 5, T1, None, True, T1),     # second current row
    (4, "Di", "F", 22, 150, 50, "W", "WES", 5, T1, T3, True, T1),         # repeated key, flag wrong
    (5, "Ed", "M", 31, 175, 77, "X", "XXX", 6, T1, T2, False, T1),
    (5, "Ed", "M", 32, 175, 78, "X", "XXX", 7, T3, None, True, T3),       # gap after key 6
]


def test_each_defect_is_reported(spark):
    dim = spark.createDataFrame(ROWS, SCHEMA)
    pk = {(r.table_name, r.key_value): r.rows for r in audit.audit_primary_key({"dim": (dim, "athlete_key")}).collect()}
    assert pk == {("dim", 5): 2}
    nulls = {r.column_name: r.null_rows for r in audit.audit_not_null({"dim": (dim, ["ID", "Name", "Height"])}).collect()}
    assert nulls == {"ID": 0, "Name": 1, "Height": 2}
    lengths = {r.column_name: (r.too_long, r.longest) for r in audit.audit_lengths({"dim": (dim, {"Sex": 1})}).collect()}
    assert lengths == {"Sex": (2, 2)}
    multi = [(r.ID, r.current_rows, r.keys) for r in audit.audit_single_current(dim, ["ID"], "athlete_key").collect()]
    assert multi == [(3, 2, [4, 5])]
    problems = sorted((r.athlete_key, r.problem) for r in audit.audit_version_intervals(dim, ["ID"], "athlete_key").collect())
    assert problems == [(5, "flag"), (5, "overlap"), (7, "gap")]


def test_repair_keeps_one_current_row_per_athlete(spark):
    dim = spark.createDataFrame(ROWS, SCHEMA)
    repaired, removed = reports.repair_multiple_current(dim)
    assert [r.athlete_key for r in removed.collect()] == [4]
    assert repaired.count() == len(ROWS) - 1
    assert audit.audit_single_current(repaired, ["ID"], "athlete_key").count() == 0
