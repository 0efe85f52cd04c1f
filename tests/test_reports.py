"""Approximate reports against exact brute-force answers, and ranking ties."""

import math
import os

import compare
from starforge.operators import reports
from starforge.plans import queries


def test_approx_distinct_within_tolerance(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {r.NOC: r.athletes for r in queries.approx_distinct_athletes_by_noc(spark, path).collect()}
    con = compare.duck(path)
    exact = dict(con.execute(
        "SELECT upper(NOC), count(DISTINCT ID) FROM athlete_entries WHERE ID IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    within = 0
    for noc, n in exact.items():
        if n < 100:
            assert abs(got[noc] - n) <= 5
        within += abs(got[noc] - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_body_quantiles_rank_within_one_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    out = queries.approx_body_quantiles_by_sport(spark, path).collect()
    con = compare.duck(path)
    from starforge.plans.reference_sql import PREPARED_CTE
    values = {}
    for sport, sex, h, w in con.execute(f"WITH {PREPARED_CTE} SELECT Sport, Sex, Height, Weight FROM prepared").fetchall():
        values.setdefault((sport, sex), ([], []))
        if h is not None:
            values[(sport, sex)][0].append(h)
        if w is not None:
            values[(sport, sex)][1].append(w)
    assert len(out) == len(values)
    for r in out:
        hs, ws = (sorted(v) for v in values[(r.Sport, r.Sex)])
        assert r.n_height == len(hs) and r.n_weight == len(ws)
        for col, vals in (("h", hs), ("w", ws)):
            for q in (25, 50, 75):
                got = r[f"{col}_p{q}"]
                if not vals:
                    assert got is None
                    continue
                target = math.ceil(q / 100 * len(vals))
                ranks = [i + 1 for i, v in enumerate(vals) if v == got]
                assert ranks, (col, q, got)
                assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_noc_rank_ties(spark):
    # medal entries made up for the test
    rows = ([(2000, "Summer", "AAA", "Gold")] * 2 + [(2000, "Summer", "BBB", "Gold"), (2000, "Summer", "BBB", "Silver")]
            + [(2000, "Summer", "CCC", "Gold"), (2000, "Summer", "CCC", "Silver")] + [(2000, "Summer", "DDD", "Bronze")]
            + [(2000, "Summer", None, "Bronze"), (2000, "Summer", "EEE", "NA")])
    df = spark.createDataFrame(rows, "Year int, Season string, NOC string, Medal string")
    ranks = {r.NOC: r.rank for r in reports.noc_medal_table(df).collect()}
    assert ranks == {"AAA": 1, "BBB": 2, "CCC": 2, "DDD": 4, None: 4}


def test_delivery_estimates_within_tolerance(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {(r.NOC, r.load_date): (r.athletes_delivered, r.athletes_to_date)
           for r in queries.approx_athletes_by_delivery(spark, path).collect()}
    con = compare.duck(path)
    rows = con.execute(
        "SELECT upper(NOC), load_date, ID FROM athlete_entries WHERE ID IS NOT NULL ORDER BY 1, 2").fetchall()
    per, seen = {}, {}
    for noc, day, i in rows:
        per.setdefault((noc, day), set()).add(i)
    exact = {}
    for noc, day in sorted(per, key=lambda k: (k[0] is None, k[0] or "", k[1])):
        seen.setdefault(noc, set()).update(per[(noc, day)])
        exact[(noc, day)] = (len(per[(noc, day)]), len(seen[noc]))
    assert set(got) == set(exact)

    def close(est, n):
        return abs(est - n) <= 5 if n < 100 else abs(est - n) <= 0.05 * n

    for k, (d, t) in exact.items():
        assert close(got[k][0], d) and close(got[k][1], t), (k, got[k], (d, t))
