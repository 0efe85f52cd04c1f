"""The four Gold tables audited together and published as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import ATHLETE_KEY, CURRENT_FLAG, DATE_INSERT, EVENT_KEY, GAME_KEY
from starforge.functions.scalars import ts_literal
from starforge.operators.scd import as_datetime
from starforge.plans import athletes
from starforge.plans.warehouse import AuditError, run_together
from starforge.sources.releases import Releases

KEYS = {"dim_athlete": ATHLETE_KEY, "dim_event": EVENT_KEY, "dim_game": GAME_KEY}


def release_problems(dims: dict[str, DataFrame], fact: DataFrame, entries: int) -> list[str]:
    """What keeps these tables from being published: one line for each broken rule."""
    problems = []
    rows = fact.count()
    if rows != entries:
        problems.append(f"fact has {rows} rows for {entries} entries")
    per_id = dims["dim_athlete"].where(CURRENT_FLAG).groupBy("ID").count()
    if not per_id.where("count > 1").isEmpty():
        problems.append("dim_athlete has several current versions of one ID")
    for name, key in KEYS.items():
        counted = dims[name].groupBy(key).count()
        if not counted.where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
            problems.append(f"{name} has a null or repeated {key}")
        used = fact.select(key).where(F.col(key).isNotNull()).distinct()
        if not used.join(dims[name].select(key), key, "left_anti").isEmpty():
            problems.append(f"fact has a {key} that {name} lacks")
    return problems


def publish_gold(spark: SparkSession, clean: DataFrame, prior: dict[str, DataFrame], root: str, load_ts,
                 keep: int = 1) -> Releases:
    """Load the four Gold tables from stored cleansed entries and publish them, or nothing.

    The release before is the state to load into; ``prior`` serves as such for the first one.
    A refused or failed load removes its own folders and leaves the published release as it
    was.  Afterwards only the newest ``keep`` releases of this run stay stored.
    """
    store = Releases(spark, root)
    known = store.tables()
    before = {name: store.read(name) if name in known else prior.get(name) for name in KEYS}
    loads = {
        "dim_athlete": lambda: athletes.load_athlete_dimension(clean, before["dim_athlete"], load_ts),
        "dim_event": lambda: athletes.load_event_dimension(clean, load_ts),
        "dim_game": lambda: athletes.load_game_dimension(clean, before["dim_game"], load_ts),
    }
    try:
        names = dict(zip(loads, run_together([lambda n=n, load=load: store.write(load(), n) for n, load in loads.items()])))
        dims = {n: store.written(folder) for n, folder in names.items()}
        names["fact"] = store.write(athletes.create_fact(clean, *dims.values(), load_ts), "fact")
        problems = release_problems(dims, store.written(names["fact"]), clean.count())
        if problems:
            raise AuditError("; ".join(problems))
        store.publish({n: [folder] for n, folder in names.items()})
    finally:
        store.prune(keep)
    return store


def release_summary(store: Releases, load_ts) -> DataFrame:
    """One row per published table: its rows, and how many of them carry ``load_ts``."""
    new = F.col(DATE_INSERT) == ts_literal(as_datetime(load_ts))
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("rows"), F.count_if(new).alias("new_rows")).select(
        F.lit(n).alias("table_name"), "rows", "new_rows") for n in [*KEYS, "fact"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
