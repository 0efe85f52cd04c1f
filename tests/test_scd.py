"""Slowly changing dimensions on hand-built batches, plus property tests over batch sequences."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import T1, T2, T3
from starforge.config import DimensionSpec
from starforge.operators import scd

SPEC = DimensionSpec(["ID"], ["ID", "Name", "Weight", "Team"], "key", ["Weight", "Team"])
SCHEMA = "ID bigint, Name string, Weight int, Team string"


def snap(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(
        (r.key, r.ID, r.Name, r.Weight, r.Team, r.valid_from, r.valid_to, r.current_flag) for r in df.collect()
    )


def load_sequence(spark, batches):
    dim = None
    for ts, rows in batches:
        s = snap(spark, rows)
        dim = scd.scd2_initial(s, SPEC, ts) if dim is None else scd.scd2_merge(dim, s, SPEC, ts).dimension
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


FIXTURE_BATCHES = [
    (T1, [(1, "Ada", 60, "N"), (2, "Bo", 80, "S"), (3, "Cy", 70, None), (4, "Di", 55, "E")]),
    (T2, [(1, "Ada", 62, "N"), (2, "Bob", 80, "S"), (3, "Cy", 70, "E"), (5, "Ed", 90, "W")]),
    (T3, [(1, "Ada", 60, "N")]),
]

EXPECTED_AFTER_T3 = [
    (1, 1, "Ada", 60, "N", T1, T2, False),
    (2, 2, "Bo", 80, "S", T1, None, True),
    (3, 3, "Cy", 70, None, T1, T2, False),
    (4, 4, "Di", 55, "E", T1, None, True),
    (5, 1, "Ada", 62, "N", T2, T3, False),
    (6, 3, "Cy", 70, "E", T2, None, True),
    (7, 5, "Ed", 90, "W", T2, None, True),
    (8, 1, "Ada", 60, "N", T3, None, True),
]


def test_type2_three_loads(spark):
    assert rows_of(load_sequence(spark, FIXTURE_BATCHES)) == EXPECTED_AFTER_T3


def test_type2_replay_is_noop(spark):
    dim = load_sequence(spark, FIXTURE_BATCHES)
    again = scd.scd2_merge(dim, snap(spark, FIXTURE_BATCHES[-1][1]), SPEC, T3).dimension
    assert rows_of(again) == EXPECTED_AFTER_T3


def test_type2_rejects_earlier_load_time(spark):
    dim = load_sequence(spark, FIXTURE_BATCHES[:2])
    with pytest.raises(scd.LoadTimeError):
        scd.scd2_merge(dim, snap(spark, FIXTURE_BATCHES[2][1]), SPEC, T1)


def test_two_current_rows_both_close(spark):
    # a legacy dimension with two current versions of ID 1
    legacy = spark.createDataFrame(
        [(1, "Ada", 60, "N", 1, T1, None, True, T1), (1, "Ada", 61, "N", 2, T1, None, True, T1)],
        "ID bigint, Name string, Weight int, Team string, key bigint, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, current_flag boolean, date_insert timestamp_ntz",
    )
    out = rows_of(scd.scd2_merge(legacy, snap(spark, [(1, "Ada", 60, "N")]), SPEC, T2).dimension)
    assert [r[7] for r in out] == [False, False, True]
    assert out[2][0] == 3


def test_snapshot_batch_rejects_conflicts(spark):
    batch = spark.createDataFrame(
        [(T1, 1, "Ada", 60, "N"), (T1, 1, "Ada", 60, "N"), (T1, 2, "Bo", 80, "S"), (T1, 2, "Bo", 81, "S"),
         (T2, 3, "Cy", 70, None)],
        "snapshot_ts timestamp_ntz, ID bigint, Name string, Weight int, Team string",
    )
    s = scd.snapshot_batch(batch, ["ID"], SPEC.attributes, "snapshot_ts", T1)
    assert [tuple(r) for r in s.rows.collect()] == [(1, "Ada", 60, "N")]
    assert [r.ID for r in s.rejected.collect()] == [2]


GAME = DimensionSpec(["Year", "Season", "City"], ["Year", "Season", "City"], "game_key")
EVENT = DimensionSpec(["Event", "Sport"], ["Event", "Sport"], "event_key")


def test_type0_append_and_idempotence(spark):
    first = spark.createDataFrame(
        [(2000, "Summer", "Alpha"), (2000, "Summer", "Delta"), (2000, "Winter", "Gamma"), (2004, "Summer", "Beta"),
         (1928, "Winter", None)],
        "Year int, Season string, City string",
    )
    dim = scd.scd0_initial(first, GAME, T1)
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    incoming = spark.createDataFrame([(2004, "Summer", "Beta"), (2004, "Winter", "Omega"), (1928, "Winter", None)],
                                     "Year int, Season string, City string")
    out = scd.scd0_append(dim, incoming, GAME, T2)
    got = {(r.Year, r.Season, r.City): (r.game_key, r.date_insert) for r in out.collect()}
    assert got[(1928, "Winter", None)] == (1, T1)
    assert got[(2004, "Winter", "Omega")] == (6, T2)
    assert len(got) == 6
    again = scd.scd0_append(spark.createDataFrame(out.collect(), out.schema), incoming, GAME, T3)
    assert again.count() == 6


def test_type1_rebuild(spark):
    members = spark.createDataFrame([("Slalom", "Skiing"), ("Relay", "Athletics"), ("Slalom", "Skiing")],
                                    "Event string, Sport string")
    out = sorted(tuple(r) for r in scd.scd1_refresh(members, EVENT, T2).collect())
    assert out == [(1, "Relay", "Athletics", T2), (2, "Slalom", "Skiing", T2)]


batch_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from([None, 50, 60]), st.sampled_from([None, "N", "S"])),
    max_size=6,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch_rows, min_size=1, max_size=4))
def test_type2_laws(spark, batches):
    seq = []
    for i, rows in enumerate(batches):
        uniq = {}
        for id_, w, t in rows:
            uniq.setdefault(id_, (id_, f"n{id_}", w, t))
        seq.append((dt.datetime(2024, 1, 1 + i), list(uniq.values())))
    dim = load_sequence(spark, seq)
    rows = rows_of(dim)
    keys = [r[0] for r in rows]
    assert len(keys) == len(set(keys))
    by_id = {}
    for r in rows:
        by_id.setdefault(r[1], []).append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: (r[5], r[0]))
        assert sum(1 for v in versions if v[7]) == 1
        for a, b in zip(versions, versions[1:]):
            assert a[6] == b[5]
            assert (a[3], a[4]) != (b[3], b[4])
    replay = scd.scd2_merge(dim, snap(spark, seq[-1][1]), SPEC, seq[-1][0]).dimension
    assert rows_of(replay) == rows


def test_merge_refuses_repeated_snapshot_key(spark):
    dim = load_sequence(spark, FIXTURE_BATCHES[:1])
    repeated = snap(spark, [(1, "Ada", 61, "N"), (1, "Ada", 62, "N")])
    with pytest.raises(Exception, match="more than one row"):
        scd.scd2_merge(dim, repeated, SPEC, T2).dimension.collect()


def test_closing_few_versions_does_not_shuffle_the_dimension(spark, monkeypatch):
    dim = load_sequence(spark, FIXTURE_BATCHES[:1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged, plans = [], []
        for few in (scd.FEW_KEYS, 0):
            monkeypatch.setattr(scd, "FEW_KEYS", few)
            merged.append(scd.scd2_merge(dim, snap(spark, FIXTURE_BATCHES[1][1]), SPEC, T2).dimension)
            plans.append(merged[-1]._jdf.queryExecution().executedPlan().toString())
        assert ["SortMergeJoin" in p for p in plans] == [False, True]
        assert rows_of(merged[0]) == rows_of(merged[1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
