"""Plan shape checks: what the optimizer must keep doing for the jobs to scale."""

import os
import re

from starforge.operators import trends
from starforge.plans import queries


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_part(plan: str) -> str:
    """The executed adaptive plan, without the initial plan printed after it."""
    return plan.split("+- == Initial Plan ==")[0]


def test_cleansing_has_no_cross_join_and_pushes_the_id_filter(spark, data_root):
    df = queries.clean(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(ID)]" in plan


def test_medal_tally_shuffles_the_entries_once(spark, data_root):
    plan = final_part(executed_plan(queries.medal_tally(spark, os.path.join(data_root, "sf0.001"))))
    dedupe = re.findall(r"Exchange hashpartitioning\(ID#\d+L, Name#\d+,", plan)
    assert len(dedupe) == 1, plan
    assert "ReusedExchange" in plan


def test_small_member_lookups_are_broadcast(spark, data_root):
    plan = final_part(executed_plan(queries.build_fact(spark, os.path.join(data_root, "sf0.001"))))
    assert re.search(r"BroadcastHashJoin \[Event#\d+, Sport#\d+\]", plan), plan
    assert re.search(r"BroadcastHashJoin \[Year#\d+, Season#\d+, City#\d+\]", plan), plan


def test_monthly_rosters_shuffle_versions_not_months(spark, data_root):
    plan = final_part(executed_plan(trends.monthly_rosters(queries.versions(spark, os.path.join(data_root, "sf0.001")))))
    assert len(re.findall(r"Exchange hashpartitioning\(ID#", plan)) == 1, plan
    assert not re.search(r"Exchange hashpartitioning\(ID#\d+L, month", plan), plan
