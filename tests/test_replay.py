"""Snapshot replay against a brute-force Python implementation of the same rules."""

import datetime as dt
import os

import duckdb
import pytest

from starforge.plans import queries, replay
from starforge.sources.tables import folder_contents

TRACKED = ["Age", "Height", "Weight", "Team", "NOC"]
PROFILE = ["ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC"]
VERSION = PROFILE + ["athlete_key", "valid_from", "valid_to", "current_flag", "date_insert"]


def brute_force_replay(path: str, by_time: bool = False) -> list[tuple]:
    con = duckdb.connect()
    versions = [dict(zip(VERSION, r)) for r in con.execute(
        f"SELECT {', '.join(VERSION)} FROM read_parquet('{path}/athlete_versions.parquet')").fetchall()]
    snaps = con.execute(
        f"SELECT snapshot_ts, received_at, {', '.join(PROFILE)} FROM read_parquet('{path}/athlete_snapshots.parquet')"
    ).fetchall()
    arrival = {}
    for r in snaps:
        arrival[r[0]] = min(arrival.get(r[0], r[1]), r[1])
    newest = max(v["valid_from"] for v in versions)
    for ts in sorted(arrival, key=lambda t: t if by_time else (arrival[t], t)):
        if ts < newest:
            continue
        rows_by_id = {}
        for r in snaps:
            if r[0] == ts:
                rows_by_id.setdefault(r[2], set()).add(tuple(r[2:]))
        batch = {i: next(iter(rows)) for i, rows in rows_by_id.items() if len(rows) == 1}
        current = {}
        for v in versions:
            if v["current_flag"]:
                current.setdefault(v["ID"], []).append(v)
        to_open = []
        for i, row in sorted(batch.items()):
            snap = dict(zip(PROFILE, row))
            curs = current.get(i, [])
            if not curs:
                to_open.append(snap)
            elif any(any(c[t] != snap[t] for t in TRACKED) for c in curs):
                for c in curs:
                    c["valid_to"], c["current_flag"] = ts, False
                to_open.append(snap)
        top = max(v["athlete_key"] for v in versions)
        for n, snap in enumerate(to_open, start=1):
            versions.append({**snap, "athlete_key": top + n, "valid_from": ts, "valid_to": None,
                             "current_flag": True, "date_insert": ts})
        newest = max(v["valid_from"] for v in versions)
    return sorted((tuple(v[c] for c in VERSION) for v in versions), key=repr)


def table_dir(data_root: str, dataset: str) -> str:
    path = os.path.join(data_root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), dataset)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_replay_matches_brute_force(spark, data_root, dataset):
    path = table_dir(data_root, dataset)
    got = sorted((tuple(r) for r in queries.scd2_replay_batches(spark, path).select(*VERSION).collect()), key=repr)
    assert got == brute_force_replay(path)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_late_batches_take_their_place_and_keys_stay(spark, data_root, dataset):
    path = table_dir(data_root, dataset)
    key, start = VERSION.index("athlete_key"), VERSION.index("valid_from")
    given = duckdb.connect().execute(f"SELECT max(athlete_key) FROM read_parquet('{path}/athlete_versions.parquet')").fetchone()[0]
    published = brute_force_replay(path)
    known = {(r[0], r[start]): r[key] for r in published if r[key] > given}
    top, expected = max(r[key] for r in published), []
    for r in sorted(brute_force_replay(path, by_time=True), key=lambda r: (r[start], r[0])):
        k = r[key] if r[key] <= given else known.get((r[0], r[start]))
        if k is None:
            k = top = top + 1
        expected.append(r[:key] + (k,) + r[key + 1 :])
    got = [tuple(r) for r in queries.apply_late_batches(spark, path).select(*VERSION).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_batches_before_the_first_late_one_are_not_merged_again(spark, scratch):
    # master data made up for the test: the batch of day 3 arrives after that of day 4
    def day(n):
        return dt.datetime(2024, 1, n)

    profile = "ID bigint, Name string, Sex string, Age int, Height int, Weight int, Team string, NOC string"
    batches = [(1, 1), (2, 2), (4, 4), (3, 5), (6, 6)]
    snapshots = spark.createDataFrame(
        [(day(ts), day(arrived), 1, "Ada", "F", 20 + ts, 170, 60, "N", "NOR") for ts, arrived in batches],
        f"snapshot_ts timestamp_ntz, received_at timestamp_ntz, {profile}")
    existing = spark.createDataFrame(
        [(1, "Ada", "F", 20, 170, 60, "N", "NOR", 5, dt.datetime(2023, 1, 1), None, True, dt.datetime(2023, 1, 1))],
        f"{profile}, athlete_key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, current_flag boolean, "
        "date_insert timestamp_ntz")
    stored = []
    replay.replay_snapshot_batches(spark, snapshots, existing, scratch, applied=lambda ts, dim: stored.append((ts, dim)))
    dim = replay.apply_late_batches(spark, snapshots, existing, f"{scratch}/dim_athlete", f"{scratch}/anew", stored)
    got = sorted((r.valid_from, r.valid_to, r.Age, r.athlete_key) for r in dim.collect())
    assert got == [(dt.datetime(2023, 1, 1), day(1), 20, 5), (day(1), day(2), 21, 6), (day(2), day(3), 22, 7),
                   (day(3), day(4), 23, 10), (day(4), day(6), 24, 8), (day(6), None, 26, 9)]
    assert len(folder_contents(spark, f"{scratch}/anew/dim_athlete")) == 3


def brute_force_log(path: str) -> list[tuple]:
    """Per batch: (batch_no, snapshot_ts, status, the eight merge counts or Nones)."""
    con = duckdb.connect()
    versions = [dict(zip(VERSION, r)) for r in con.execute(
        f"SELECT {', '.join(VERSION)} FROM read_parquet('{path}/athlete_versions.parquet')").fetchall()]
    snaps = con.execute(
        f"SELECT snapshot_ts, received_at, {', '.join(PROFILE)} FROM read_parquet('{path}/athlete_snapshots.parquet')"
    ).fetchall()
    arrival = {}
    for r in snaps:
        arrival[r[0]] = min(arrival.get(r[0], r[1]), r[1])
    out = []
    for n, ts in enumerate(sorted(arrival, key=lambda t: (arrival[t], t))):
        newest = max(v["valid_from"] for v in versions)
        if ts < newest:
            out.append((n, ts, "late") + (None,) * 8)
            continue
        rows_by_id = {}
        for r in snaps:
            if r[0] == ts:
                rows_by_id.setdefault(r[2], set()).add(tuple(r[2:]))
        batch = {i: next(iter(rows)) for i, rows in rows_by_id.items() if len(rows) == 1}
        current = {}
        for v in versions:
            if v["current_flag"]:
                current.setdefault(v["ID"], []).append(v)
        unchanged = changed = new = closed = 0
        to_open = []
        for i, row in sorted(batch.items()):
            snap = dict(zip(PROFILE, row))
            curs = current.get(i, [])
            if not curs:
                new += 1
                to_open.append(snap)
            elif any(any(c[t] != snap[t] for t in TRACKED) for c in curs):
                changed += 1
                closed += len(curs)
                for c in curs:
                    c["valid_to"], c["current_flag"] = ts, False
                to_open.append(snap)
            else:
                unchanged += 1
        absent = sum(1 for i in current if i not in rows_by_id)
        top = max(v["athlete_key"] for v in versions)
        for k, snap in enumerate(to_open, start=1):
            versions.append({**snap, "athlete_key": top + k, "valid_from": ts, "valid_to": None,
                             "current_flag": True, "date_insert": ts})
        out.append((n, ts, "applied", len(rows_by_id), len(rows_by_id) - len(batch), unchanged, changed, new,
                    absent, closed, len(to_open)))
    return out


def test_replay_log_matches_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    cols = ["batch_no", "snapshot_ts", "status", "snapshot_ids", "rejected_ids", "unchanged_ids", "changed_ids",
            "new_ids", "absent_ids", "closed_rows", "opened_rows"]
    got = sorted(tuple(r) for r in queries.snapshot_replay_log(spark, path).select(*cols).collect())
    assert got == brute_force_log(path)
