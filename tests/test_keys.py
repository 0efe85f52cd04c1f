import random

import pytest

from starforge.operators.keys import assign_keys

PATHS = [False, True]


@pytest.mark.parametrize("few", PATHS)
def test_assign_keys_matches_sorted_enumeration(spark, few):
    rnd = random.Random(7)
    rows = list({(rnd.randint(0, 50), rnd.choice([None, "a", "b", "é", "Z"])) for _ in range(400)})
    df = spark.createDataFrame(rows, "k int, s string")
    want = {r: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")))}
    for parts in (1, 3, 17):
        got = {(r.k, r.s): r.key for r in assign_keys(df.repartition(parts), ["k", "s"], "key", 100, few=few).collect()}
        assert got == {r: k + 100 for r, k in want.items()}


@pytest.mark.parametrize("few", PATHS)
def test_assign_keys_empty(spark, few):
    assert assign_keys(spark.range(0), ["id"], "key", few=few).count() == 0


def test_distributed_keys_with_hot_key(spark):
    # a third of the rows share the first key column
    rows = [(1, f"p{i:05d}") for i in range(3000)] + [(i, "x") for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(9)
    got = assign_keys(df, ["k", "s"], "key").orderBy("key").collect()
    assert [(r.k, r.s) for r in got] == sorted(rows)
    assert [r.key for r in got] == list(range(1, len(rows) + 1))


def test_growing_rows_are_never_sorted_in_one_task(spark):
    plan = assign_keys(spark.range(10), ["id"], "key")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan.split("BroadcastExchange")[0]
