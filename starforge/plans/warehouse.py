"""Stage jobs: Bronze, Silver and Gold over versioned Parquet tables under one root.

Layout under ``root``::

    bronze/stg_athlete_events
    silver/athlete_events_clean, silver/athlete_clean, silver/event_clean, silver/game_clean
    gold/dim_athlete, gold/dim_event, gold/dim_game, gold/fact_athlete_results

Every table is written through :func:`starforge.sources.tables.write_table`, so readers
never see a half-written table and a failed stage leaves the previous state in place.
A whole load is repeatable: rerunning it with the same inputs and load time reaches
the same state, because each stage recomputes from stored inputs, a type 2 merge of an
already-merged snapshot changes nothing, and a type 0 append of known members adds none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import (
    ATHLETE_KEY, BRONZE_SCHEMA, ENTRY_COLUMNS, EVENT_KEY, GAME_KEY, NO_MEDAL, SOURCE_FILE,
)
from starforge.functions.scalars import csv_fields
from starforge.operators.audit import audit_primary_key
from starforge.operators.fact import presence_flag
from starforge.plans import athletes
from starforge.sources.csv_files import folder_lines
from starforge.sources.csv_lines import is_blank, read_csv_lines
from starforge.sources.tables import (
    Staged, discard, publish, read_if_exists, read_table, require_rows, stage_table, write_table,
)


DIMENSIONS = ["dim_athlete", "dim_event", "dim_game"]


class AuditError(RuntimeError):
    """Raised when a staged table fails its audit and is not swapped in."""


@dataclass(frozen=True)
class Layout:
    """Table paths of one warehouse: ``<root>/<layer>/<table>``, or explicit layer roots."""

    root: str
    silver_root: str | None = None
    gold_root: str | None = None

    def _layer(self, layer: str, explicit: str | None) -> str:
        return (explicit or f"{self.root.rstrip('/')}/{layer}").rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self._layer('bronze', None)}/stg_athlete_events"

    @property
    def clean(self) -> str:
        return self.silver("athlete_events_clean")

    def silver(self, table: str) -> str:
        return f"{self._layer('silver', self.silver_root)}/{table}"

    def gold(self, table: str) -> str:
        return f"{self._layer('gold', self.gold_root)}/{table}"


def key_audit(name: str, key: str):
    """A staging check: the surrogate key must be unique and non-null."""

    def check(staged: DataFrame) -> None:
        if not audit_primary_key({name: (staged, key)}).isEmpty():
            raise AuditError(f"{name}: surrogate key {key} is null or repeated; table not swapped in")

    return check


def ingest_bronze(spark: SparkSession, lines: DataFrame, bronze_path: str) -> DataFrame:
    """Delivered CSV lines to the Bronze table; refuses input without data rows.

    The emptiness probe runs before anything is written, so an empty delivery leaves the
    existing Bronze table untouched.
    """
    parsed = read_csv_lines(lines, BRONZE_SCHEMA)
    require_rows(parsed, "delivered files")
    return write_table(parsed, bronze_path)


def load_csv_folder(spark: SparkSession, folder: str, bronze_path: str) -> DataFrame:
    """Load a folder of delivered CSV files into Bronze and account for every file and line.

    A header is valid if it names each entry column exactly once; the data lines below it
    are matched to the columns by name and stored with their file's name.  Files without a
    valid header add no rows.  If no file does, the load fails and Bronze stays as it was.
    Returns one row per file: its lines, how many were blank, and what Bronze now holds of
    it.  A file of zero bytes has no lines and is not listed.
    """
    lines = folder_lines(spark, folder)
    columns = F.array_sort(F.array(*map(F.lit, ENTRY_COLUMNS)))
    names_all_once = F.array_sort(F.filter(csv_fields("line"), lambda v: F.array_contains(columns, v))) == columns
    is_first = F.col("line_no") == 1
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~is_first & is_blank(F.col("line"))).alias("blank_lines"),
        F.max(F.when(is_first, names_all_once)).alias("_valid"),
    ).checkpoint()
    valid = lines.join(files.where("_valid"), "file_name", "left_semi")
    rows = read_csv_lines(valid, BRONZE_SCHEMA, source_col=SOURCE_FILE)
    bronze = write_table(require_rows(rows, f"CSV files in {folder}"), bronze_path)
    stored = bronze.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Medal") != NO_MEDAL).alias("medals"),
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
    )
    status = F.when(F.col("_valid"), F.when(F.col("rows") > 0, "loaded").otherwise("no_data")).otherwise("no_header")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "blank_lines", "rows", "medals")]
    return files.join(stored, "file_name", "left").select(
        "file_name", status.alias("status"), *counts, "first_year", "last_year"
    )


def transform_silver(spark: SparkSession, bronze: DataFrame, layout: Layout,
                     fills: Mapping[str, int | None] | None = None) -> DataFrame:
    """Cleanse and impute Bronze entries; write the entries and the three entity tables.

    The means are computed once, inside the single job that writes the cleansed entries;
    the entity tables are then derived from that stored table, not from Bronze again.
    """
    return write_silver(athletes.clean_entries(bronze, fills), layout)


def write_silver(entries: DataFrame, layout: Layout) -> DataFrame:
    """Store cleansed entries and the three entity tables derived from them."""
    clean = write_table(entries, layout.clean)
    run_together([
        lambda: write_table(athletes.athlete_members(clean), layout.silver("athlete_clean")),
        lambda: write_table(athletes.event_members(clean), layout.silver("event_clean")),
        lambda: write_table(athletes.game_members(clean), layout.silver("game_clean")),
    ])
    return clean


def run_together(jobs: list[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Run independent writes as concurrent Spark jobs; the first failure is raised.

    Small tables leave most executors idle; submitting them together lets the scheduler
    interleave their tasks.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def _prior(spark: SparkSession, layout: Layout, name: str, prior: Mapping[str, DataFrame] | None) -> DataFrame | None:
    stored = read_if_exists(spark, layout.gold(name))
    if stored is not None:
        return stored
    return (prior or {}).get(name)


def stage_dimensions(spark: SparkSession, clean: DataFrame, layout: Layout, load_ts,
                     prior: Mapping[str, DataFrame] | None = None) -> dict[str, Staged]:
    """Write and audit the three dimensions of one load without publishing any.

    If one of them fails, the others are discarded as well.
    """
    def athlete() -> Staged:
        dim = athletes.load_athlete_dimension(clean, _prior(spark, layout, "dim_athlete", prior), load_ts)
        return stage_table(dim, layout.gold("dim_athlete"), check=key_audit("dim_athlete", ATHLETE_KEY))

    def event() -> Staged:
        dim = athletes.load_event_dimension(clean, load_ts)
        return stage_table(dim, layout.gold("dim_event"), check=key_audit("dim_event", EVENT_KEY))

    def game() -> Staged:
        dim = athletes.load_game_dimension(clean, _prior(spark, layout, "dim_game", prior), load_ts)
        return stage_table(dim, layout.gold("dim_game"), check=key_audit("dim_game", GAME_KEY))

    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [pool.submit(job) for job in (athlete, event, game)]
    failed = [f.exception() for f in futures if f.exception()]
    if failed:
        discard(spark, [f.result() for f in futures if not f.exception()])
        raise failed[0]
    return dict(zip(DIMENSIONS, (f.result() for f in futures)))


def create_dimensions(spark: SparkSession, clean: DataFrame, layout: Layout, load_ts,
                      prior: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Athlete (type 2), event (type 1) and game (type 0) loads with one load time.

    Prior state is the stored Gold table; ``prior`` seeds a warehouse whose Gold layer is
    still empty.  The three are published together once all have passed their audits.
    """
    staged = stage_dimensions(spark, clean, layout, load_ts, prior)
    return dict(zip(staged, publish(spark, list(staged.values()))))


def stage_fact(clean: DataFrame, dims: Mapping[str, DataFrame], layout: Layout, load_ts,
               expected: tuple[int, int] | None = None) -> Staged:
    """Write the whole fact table; refuses one whose rows or medals differ from the entries'.

    ``expected`` are those two numbers, if the caller knows them already.
    """
    fact = athletes.create_fact(clean, dims["dim_athlete"], dims["dim_event"], dims["dim_game"], load_ts)
    totals = [F.count(F.lit(1)), F.coalesce(F.sum("medal_count"), F.lit(0))]
    expected = expected or presence_flag(clean).agg(*totals).first()

    def complete(staged: DataFrame) -> None:
        got = staged.agg(*totals).first()
        if tuple(got) != tuple(expected):
            raise AuditError(f"fact has {got[0]} rows and {got[1]} medals for {expected[0]} entries with "
                             f"{expected[1]}; not swapped in")

    return stage_table(fact, layout.gold("fact_athlete_results"), check=complete)


def create_fact(spark: SparkSession, clean: DataFrame, dims: Mapping[str, DataFrame], layout: Layout,
                load_ts) -> DataFrame:
    """Rebuild the whole fact table from the published dimensions."""
    return publish(spark, [stage_fact(clean, dims, layout, load_ts)])[0]


def create_gold(spark: SparkSession, clean: DataFrame, layout: Layout, load_ts,
                prior: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All four Gold tables of one load, published together or not at all; returns the fact."""
    dims = stage_dimensions(spark, clean, layout, load_ts, prior)
    try:
        fact = stage_fact(clean, {name: s.data for name, s in dims.items()}, layout, load_ts)
    except BaseException:
        discard(spark, dims.values())
        raise
    return publish(spark, [*dims.values(), fact])[-1]


def run_warehouse_load(spark: SparkSession, lines: DataFrame, root: str, load_ts,
                       prior: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One whole load: delivered lines to Bronze, Silver, the Gold dimensions and the fact.

    All tables written by the run carry the same ``load_ts``.  Returns the fact table.
    """
    layout = Layout(root)
    bronze = ingest_bronze(spark, lines, layout.bronze)
    clean = transform_silver(spark, bronze, layout)
    return create_gold(spark, clean, layout, load_ts, prior)


def gold_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, Layout(root).gold(name))
