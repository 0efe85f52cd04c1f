"""The fact stored by edition year, of which a load replaces only the years that change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import DATE_INSERT
from starforge.functions.scalars import ts_literal
from starforge.operators.scd import as_datetime
from starforge.sources.releases import Releases

FACT, PRINTS, PART = "fact_by_year", "fact_by_year_prints", "part"
NO_YEAR = "none"


def _part() -> F.Column:
    return F.coalesce(F.col("Year").cast("string"), F.lit(NO_YEAR))


def year_prints(fact: DataFrame) -> DataFrame:
    """For each year, what tells one bag of fact rows from another, load stamps aside: the
    number of rows and two 64-bit combinations of their hashes."""
    columns = [F.struct(c, F.col(c).isNull()) for c in fact.columns if c != DATE_INSERT]
    return fact.groupBy(_part().alias(PART)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string").alias("total"),
        F.bit_xor(F.xxhash64(F.lit(1), *columns)).alias("mixed"),
    )


def refresh_fact_years(store: Releases, fact: DataFrame, load_ts) -> list[str]:
    """Bring the stored fact up to ``fact`` (with a Year column); returns the years replaced.

    A year whose rows are the same as before, repetitions included, keeps its files and load
    stamps.  The others are written anew and take the place of the old ones together, once all
    are ready.  The few rows of :func:`year_prints` are kept with the fact, so the stored fact
    is never read.  The new fact is computed once, into a folder that goes at the end.
    """
    known, draft = store.tables(), store.write(fact, FACT)
    fact = store.written(draft)
    old = {r[PART]: tuple(r) for r in store.read(PRINTS).collect()} if PRINTS in known else {}
    prints = store.write(year_prints(fact).coalesce(1), PRINTS)
    new = {r[PART]: tuple(r) for r in store.written(prints).collect()}
    changed = sorted(p for p in new if new[p] != old.get(p))
    place = {f.rsplit("=", 1)[1]: f for f in known.get(FACT, [])}
    place = {p: f for p, f in place.items() if p in new}
    if changed:
        years = [int(p) for p in changed if p != NO_YEAR]
        is_changed = F.col("Year").isin(years) | (F.col("Year").isNull() if NO_YEAR in changed else F.lit(False))
        rows = fact.where(is_changed).withColumn(DATE_INSERT, ts_literal(as_datetime(load_ts)))
        folder = store.write(rows.withColumn(PART, _part()), FACT, PART)
        place.update({p: f"{folder}/{PART}={p}" for p in changed})
    if new != old:
        store.publish({FACT: [place[p] for p in sorted(place)], PRINTS: [prints]})
    store.drop(draft)
    return changed
