"""Runnable jobs: each takes a session and the folder holding the source tables.

Source tables are read as ``<data_dir>/<table>.parquet``.  Jobs that write tables do so in
a fresh folder under the shared checkpoint root (see :func:`starforge.session.work_dir`)
and return what they wrote, read back.  Parameters default to the values of a standard
daily run and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import config as C
from starforge.functions.scalars import ts_literal
from starforge.operators import audit, cleanse, estimates, identity, keys, reconcile, reports, scd, trends
from starforge.plans import athletes, fact_years, release, trace, warehouse
from starforge.plans.history import History
from starforge.session import work_dir
from starforge.sources.releases import Releases
from starforge.sources.tables import require_rows as _require_rows
from starforge.sources.tables import export_table, write_table

SNAPSHOT_TS = "2024-01-01 00:00:00"
LOAD_TS = "2024-04-01 00:00:00"
AS_OF = "2023-07-01 00:00:00"


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "athlete_entries")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.clean_entries(entries(spark, data_dir))


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "athlete_versions")


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "event_keys")


def game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "game_keys")


def prior_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Dimensions left by earlier loads, as the starting state of a warehouse."""
    return {
        "dim_athlete": versions(spark, data_dir),
        "dim_event": event_keys(spark, data_dir),
        "dim_game": game_keys(spark, data_dir),
    }


# ---------------------------------------------------------------- reports over the star


def medal_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and medals per country code (from the athlete's latest profile) and year."""
    return reports.medal_tally(clean(spark, data_dir)).select("NOC", "Year", "entries", "medals")


def medal_tally_star(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """Entries and medals per country code and edition year, read from the stored star schema.

    A first load (no prior dimensions) is written to a fresh warehouse folder, then the
    tally joins the fact to the athletes' current versions and to the game dimension.  An
    entry whose edition has a null part finds no game member and counts under a null Year.
    """
    layout = warehouse.Layout(work_dir(spark, "star"))
    c = warehouse.transform_silver(spark, entries(spark, data_dir), layout)
    dims = warehouse.create_dimensions(spark, c, layout, load_ts)
    fact = warehouse.create_fact(spark, c, dims, layout, load_ts)
    return reports.star_tally(fact, dims["dim_athlete"], dims["dim_game"]).select("NOC", "Year", "entries", "medals")


def medal_tally_by_sport_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medal_tally_by_sport_edition(clean(spark, data_dir))


def noc_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.noc_medal_table(clean(spark, data_dir))


def top_medalists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_medalists(clean(spark, data_dir), n)


def athlete_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.athlete_career_summary(clean(spark, data_dir))


def approx_distinct_athletes_by_noc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct athletes per upper-cased country code.

    Distinct counts ignore repeats, so the dedupe and imputation of the cleansed entries
    cannot change the answer and are skipped; only ID and NOC are read.
    """
    e = cleanse.upper_codes(cleanse.drop_null_keys(entries(spark, data_dir).select("ID", "NOC"), ["ID"]), ["NOC"])
    return reports.approx_distinct_athletes(e, "NOC").select("NOC", "athletes")


def approx_athletes_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct athletes per upper-cased country code in each delivery and to date.

    As for the per-code estimate, repeats cannot change a distinct count, so only the
    null-ID filter and the code normalisation are applied.
    """
    e = cleanse.upper_codes(
        cleanse.drop_null_keys(entries(spark, data_dir).select("ID", "NOC", C.LOAD_DATE), ["ID"]), ["NOC"]
    )
    return reports.delivery_athlete_estimates(e, "NOC")


def approx_body_quantiles_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_body_quantiles(athletes.prepared_entries(entries(spark, data_dir)))


def ambiguous_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ambiguous_event_names(clean(spark, data_dir))


def ambiguous_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ambiguous_editions(clean(spark, data_dir))


def athlete_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.athlete_profile_conflicts(clean(spark, data_dir))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_delivery_report(entries(spark, data_dir))


def entry_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.entry_quality_profile(entries(spark, data_dir))


def quarantine_invalid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw entries with the rules they break; written to their own table.

    The loadable rows are written alongside, ready for the load.
    """
    root = work_dir(spark, "quarantine")
    loadable, quarantined = reports.split_quarantine(entries(spark, data_dir))
    stored = write_table(quarantined, f"{root}/quarantined_entries")
    write_table(loadable, f"{root}/loadable_entries")
    return stored


# ---------------------------------------------------------------- audits


def _dimension_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "athlete_versions": versions(spark, data_dir),
        "event_keys": event_keys(spark, data_dir),
        "game_keys": game_keys(spark, data_dir),
    }


_AS_DIM = {"athlete_versions": "dim_athlete", "event_keys": "dim_event", "game_keys": "dim_game"}
_KEY_OF = {"athlete_versions": C.ATHLETE_KEY, "event_keys": C.EVENT_KEY, "game_keys": C.GAME_KEY}


def audit_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _dimension_tables(spark, data_dir)
    return audit.audit_primary_key({n: (df, _KEY_OF[n]) for n, df in t.items()})


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _dimension_tables(spark, data_dir)
    return audit.audit_not_null({n: (df, C.DECLARED_NOT_NULL[_AS_DIM[n]]) for n, df in t.items()})


def audit_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _dimension_tables(spark, data_dir)
    return audit.audit_lengths({n: (df, C.DECLARED_LENGTHS[_AS_DIM[n]]) for n, df in t.items()})


def audit_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_single_current(versions(spark, data_dir), ["ID"], C.ATHLETE_KEY)


def audit_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_version_intervals(versions(spark, data_dir), ["ID"], C.ATHLETE_KEY).select(
        C.ATHLETE_KEY, "ID", "problem"
    )


def repair_multiple_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension with one current version per athlete; removed rows go to a side table."""
    root = work_dir(spark, "repair")
    repaired, removed = reports.repair_multiple_current(versions(spark, data_dir))
    write_table(removed, f"{root}/removed_current_versions")
    return write_table(repaired, f"{root}/dim_athlete")


def _keyed_against_given(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.keyed_entries(clean(spark, data_dir), versions(spark, data_dir),
                                  event_keys(spark, data_dir), game_keys(spark, data_dir))


def fact_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_orphan_report(_keyed_against_given(spark, data_dir))


def audit_fact_completeness(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    c = clean(spark, data_dir)
    f = athletes.create_fact(c, versions(spark, data_dir), event_keys(spark, data_dir), game_keys(spark, data_dir), load_ts)
    return reports.fact_completeness(c, f)


# ---------------------------------------------------------------- sources and sinks


def entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "entry_files")


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "bronze"))
    return warehouse.ingest_bronze(spark, entry_lines(spark, data_dir), layout.bronze)


# ---------------------------------------------------------------- cleansing steps


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.dedupe_rows(entries(spark, data_dir), C.ENTRY_COLUMNS)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.drop_null_keys(entries(spark, data_dir), ["ID"])


def upper_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.upper_codes(entries(spark, data_dir), ["NOC"])


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.fill_constants(entries(spark, data_dir), {"Medal": C.NO_MEDAL})


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.lenient_ints(entries(spark, data_dir), C.BODY_COLUMNS)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.entry_means(entries(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.impute_mean(athletes.prepared_entries(entries(spark, data_dir)), C.BODY_COLUMNS).select(
        *C.ENTRY_COLUMNS
    )


def impute_fixed_means(spark: SparkSession, data_dir: str, age_fill: int | None = None,
                       height_fill: int | None = None, weight_fill: int | None = None) -> DataFrame:
    fills = {"Age": age_fill, "Height": height_fill, "Weight": weight_fill}
    return athletes.clean_entries(entries(spark, data_dir), fills)


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed entries, written as athlete_events_clean and read back."""
    layout = warehouse.Layout(work_dir(spark, "silver"))
    return write_table(clean(spark, data_dir), layout.clean)


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "silver"))
    return warehouse.transform_silver(spark, entries(spark, data_dir), layout)


def extract_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "silver"))
    return write_table(athletes.athlete_members(clean(spark, data_dir)), layout.silver("athlete_clean"))


def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "silver"))
    return write_table(athletes.event_members(clean(spark, data_dir)), layout.silver("event_clean"))


def extract_games(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "silver"))
    return write_table(athletes.game_members(clean(spark, data_dir)), layout.silver("game_clean"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.latest_profiles(clean(spark, data_dir))


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.with_medal_count(clean(spark, data_dir))


# ---------------------------------------------------------------- keys and type 0 / 1


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = athletes.athlete_members(clean(spark, data_dir))
    return keys.assign_keys(profiles, C.PROFILE_COLUMNS, "profile_key")


def continue_keys(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    snap = source(spark, data_dir, "athlete_snapshots").filter(
        F.col("snapshot_ts") == F.lit(snapshot_ts).cast("timestamp_ntz")
    )
    existing = versions(spark, data_dir)
    fresh = snap.select("ID").distinct().join(existing.select("ID"), "ID", "left_anti")
    return scd.continue_keys(fresh, C.ATHLETE_SPEC, keys.max_key(existing, C.ATHLETE_KEY)).select("ID", C.ATHLETE_KEY)


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.new_members(athletes.game_members(clean(spark, data_dir)), game_keys(spark, data_dir), C.GAME_COLUMNS)


def scd0_initial(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    return scd.scd0_initial(athletes.game_members(clean(spark, data_dir)), C.GAME_SPEC, load_ts)


def scd0_append(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    members = entries(spark, data_dir).select(*C.GAME_COLUMNS)
    return scd.scd0_append(game_keys(spark, data_dir), members, C.GAME_SPEC, load_ts)


def scd1_refresh(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    return scd.scd1_refresh(entries(spark, data_dir).select(*C.EVENT_COLUMNS), C.EVENT_SPEC, load_ts)


# ---------------------------------------------------------------- fact


def lookup_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.with_athlete_key(clean(spark, data_dir), versions(spark, data_dir))


def lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.with_member_keys(clean(spark, data_dir), event_keys(spark, data_dir), game_keys(spark, data_dir))


def build_fact(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    return athletes.create_fact(clean(spark, data_dir), versions(spark, data_dir), event_keys(spark, data_dir),
                                game_keys(spark, data_dir), load_ts)


def export_fact_by_year(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """The fact with each entry's Year, written as one partition folder per Year."""
    f = athletes.create_fact(clean(spark, data_dir), versions(spark, data_dir), event_keys(spark, data_dir),
                             game_keys(spark, data_dir), load_ts, extra=["Year"])
    out = export_table(f, f"{work_dir(spark, 'export')}/fact_by_year", partition_by=["Year"])
    return out.select(*C.FACT_COLUMNS, F.col("Year").cast("int").alias("Year"))


# ---------------------------------------------------------------- type 2 athlete dimension


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.current_rows(versions(spark, data_dir))


def _snapshot(spark: SparkSession, data_dir: str, snapshot_ts) -> scd.Snapshot:
    return athletes.athlete_snapshot_batch(source(spark, data_dir, "athlete_snapshots"), snapshot_ts)


def detect_changes(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    snap = _snapshot(spark, data_dir, snapshot_ts)
    return scd.detect_changes(snap.rows, scd.current_rows(versions(spark, data_dir)), C.ATHLETE_SPEC)


def changed_keys(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    return scd.changed_keys(detect_changes(spark, data_dir, snapshot_ts), ["ID"])


def expire_versions(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS, load_ts=None) -> DataFrame:
    cur = scd.current_rows(versions(spark, data_dir))
    return scd.expire_versions(cur, changed_keys(spark, data_dir, snapshot_ts), ["ID"], load_ts or snapshot_ts)


def unchanged_rows(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    cur = scd.current_rows(versions(spark, data_dir))
    return scd.unchanged_rows(cur, changed_keys(spark, data_dir, snapshot_ts), ["ID"])


def scd2_new_versions(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS, load_ts=None) -> DataFrame:
    existing = versions(spark, data_dir)
    snap = _snapshot(spark, data_dir, snapshot_ts)
    changed = scd.changed_keys(scd.detect_changes(snap.rows, scd.current_rows(existing), C.ATHLETE_SPEC), ["ID"])
    return scd.new_versions(snap.rows, changed, C.ATHLETE_SPEC, keys.max_key(existing, C.ATHLETE_KEY),
                            load_ts or snapshot_ts)


def scd2_initial(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS, load_ts=None) -> DataFrame:
    """First type 2 load from one snapshot batch; IDs with conflicting rows are reported."""
    root = work_dir(spark, "scd2-initial")
    snap = _snapshot(spark, data_dir, snapshot_ts)
    write_table(snap.rejected, f"{root}/rejected_ids")
    return scd.scd2_initial(snap.rows, C.ATHLETE_SPEC, load_ts or snapshot_ts)


def scd2_merge(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS, load_ts=None) -> DataFrame:
    """Type 2 load of one snapshot batch into the given dimension, written via staging."""
    root = work_dir(spark, "scd2-merge")
    snap = _snapshot(spark, data_dir, snapshot_ts)
    write_table(snap.rejected, f"{root}/rejected_ids")
    merged = scd.scd2_merge(versions(spark, data_dir), snap.rows, C.ATHLETE_SPEC, load_ts or snapshot_ts)
    return write_table(merged.dimension, f"{root}/dim_athlete", check=warehouse.key_audit("dim_athlete", C.ATHLETE_KEY))


def scd2_merge_summary(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS, load_ts=None) -> DataFrame:
    existing = versions(spark, data_dir)
    snap = _snapshot(spark, data_dir, snapshot_ts)
    merged = scd.scd2_merge(existing, snap.rows, C.ATHLETE_SPEC, load_ts or snapshot_ts)
    return scd.scd2_summary(existing, snap, merged, C.ATHLETE_SPEC)


def scd2_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot batches applied in arrival order; batches arriving out of time order
    are rejected and recorded, conflicting IDs are recorded per batch, and the dimension is
    written after every batch."""
    from starforge.plans.replay import replay_snapshot_batches

    return replay_snapshot_batches(
        spark, source(spark, data_dir, "athlete_snapshots"), versions(spark, data_dir), work_dir(spark, "scd2-replay")
    )


def snapshot_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot batch in arrival order: applied or rejected as late, with the counts of
    what its type 2 merge did (a run log of the snapshot replay)."""
    from starforge.plans.replay import replay_log, replay_snapshot_batches

    root = work_dir(spark, "scd2-replay-log")
    replay_snapshot_batches(spark, source(spark, data_dir, "athlete_snapshots"), versions(spark, data_dir), root,
                            log=True)
    return replay_log(spark, root)


def apply_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed dimension after its late batches were brought in at their own time."""
    from starforge.plans.replay import apply_late_batches as apply, replay_snapshot_batches

    snapshots, existing = source(spark, data_dir, "athlete_snapshots"), versions(spark, data_dir)
    root, stored = work_dir(spark, "late-batches"), []
    replay_snapshot_batches(spark, snapshots, existing, root, applied=lambda ts, dim: stored.append((ts, dim)))
    return apply(spark, snapshots, existing, f"{root}/dim_athlete", f"{root}/in_time_order", stored)


def version_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.version_change_log(versions(spark, data_dir))


def athlete_version_asof(spark: SparkSession, data_dir: str, at=AS_OF) -> DataFrame:
    return reports.version_asof(versions(spark, data_dir), at)


# ---------------------------------------------------------------- whole loads


def load_athlete_dimension(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "gold"))
    dim = athletes.load_athlete_dimension(clean(spark, data_dir), versions(spark, data_dir), load_ts)
    return write_table(dim, layout.gold("dim_athlete"), check=warehouse.key_audit("dim_athlete", C.ATHLETE_KEY))


def load_event_dimension(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "gold"))
    dim = athletes.load_event_dimension(clean(spark, data_dir), load_ts)
    return write_table(dim, layout.gold("dim_event"), check=warehouse.key_audit("dim_event", C.EVENT_KEY))


def load_game_dimension(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    layout = warehouse.Layout(work_dir(spark, "gold"))
    dim = athletes.load_game_dimension(clean(spark, data_dir), game_keys(spark, data_dir), load_ts)
    return write_table(dim, layout.gold("dim_game"), check=warehouse.key_audit("dim_game", C.GAME_KEY))


def create_dimensions(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """Run the three dimension loads; returns one summary row per dimension written."""
    layout = warehouse.Layout(work_dir(spark, "warehouse"))
    dims = warehouse.create_dimensions(spark, clean(spark, data_dir), layout, load_ts, prior_dimensions(spark, data_dir))
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("rows"),
               F.max(key).cast("long").alias("max_key"))
        for name, df, key in [
            ("dim_athlete", dims["dim_athlete"], C.ATHLETE_KEY),
            ("dim_event", dims["dim_event"], C.EVENT_KEY),
            ("dim_game", dims["dim_game"], C.GAME_KEY),
        ]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def create_fact(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """This run's dimension loads, then the fact rebuilt against them."""
    layout = warehouse.Layout(work_dir(spark, "warehouse"))
    c = warehouse.transform_silver(spark, entries(spark, data_dir), layout)
    dims = warehouse.create_dimensions(spark, c, layout, load_ts, prior_dimensions(spark, data_dir))
    return warehouse.create_fact(spark, c, dims, layout, load_ts)


def run_warehouse_load(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    return warehouse.run_warehouse_load(spark, entry_lines(spark, data_dir), work_dir(spark, "warehouse"), load_ts,
                                        prior_dimensions(spark, data_dir))


def athlete_versions_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the athlete dimension opened and closed at each load time."""
    return reports.versions_by_load(versions(spark, data_dir))


def event_key_drift(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """Events whose key a type 1 rebuild from the cleansed entries would move, add or drop,
    with the number of entries whose fact key changes as a result."""
    c = clean(spark, data_dir)
    rebuilt = athletes.load_event_dimension(c, load_ts)
    return reports.member_key_drift(event_keys(spark, data_dir), rebuilt, C.EVENT_COLUMNS, C.EVENT_KEY, c)


# ---------------------------------------------------------------- trends and reconciliation


def alltime_medal_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time medals and rank of each country after each edition, a team's medal counted once."""
    return trends.alltime_standings(clean(spark, data_dir))


def athlete_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many athletes of each debut year return in each later year."""
    return trends.return_cohorts(entries(spark, data_dir))


def monthly_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes, movers and mean body measures per country and month, after all master-data batches."""
    return trends.monthly_rosters(scd2_replay_batches(spark, data_dir))


def entry_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that the fact counts more than once, with the columns in which their entries differ."""
    return reconcile.entry_grain_conflicts(clean(spark, data_dir))


def reconcile_athlete_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes that results and master data do not agree on."""
    return reconcile.reconcile_athletes(clean(spark, data_dir), source(spark, data_dir, "athlete_snapshots"))


def build_fact_asof(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """The fact with the athlete version valid when each result was delivered."""
    fact = athletes.create_fact_asof(
        entries(spark, data_dir), scd2_replay_batches(spark, data_dir), event_keys(spark, data_dir),
        game_keys(spark, data_dir), load_ts,
    )
    return write_table(fact, warehouse.Layout(work_dir(spark, "warehouse")).gold("fact_athlete_results"))


# ---------------------------------------------------------------- releases and partial loads


def publish_gold_release(spark: SparkSession, data_dir: str, load_ts=LOAD_TS, keep: int = 1) -> DataFrame:
    """All four Gold tables loaded, audited and published as one release; one row per table.

    The athlete dimension left by earlier loads is mended first, since a release with several
    current versions of one athlete is refused.
    """
    root = work_dir(spark, "release")
    c = write_table(clean(spark, data_dir), f"{root}/athlete_events_clean")
    prior = {**prior_dimensions(spark, data_dir), "dim_athlete": repair_multiple_current(spark, data_dir)}
    return release.release_summary(release.publish_gold(spark, c, prior, f"{root}/gold", load_ts, keep), load_ts)


def refresh_fact_years(spark: SparkSession, data_dir: str, old_ts=LOAD_TS, new_ts="2024-04-02 00:00:00") -> DataFrame:
    """The fact by year as published before the latest delivery, brought up to date with it."""
    raw = entries(spark, data_dir)
    latest = raw.agg(F.max(C.LOAD_DATE)).first()[0]
    store = Releases(spark, work_dir(spark, "fact-years"))

    def fact(rows: DataFrame, load_ts) -> DataFrame:
        return athletes.create_fact(athletes.clean_entries(rows), versions(spark, data_dir), event_keys(spark, data_dir),
                                    game_keys(spark, data_dir), load_ts, extra=["Year"])

    fact_years.refresh_fact_years(store, fact(raw.where(F.col(C.LOAD_DATE) < F.lit(latest)), old_ts), old_ts)
    fact_years.refresh_fact_years(store, fact(raw, new_ts), new_ts)
    return store.read(fact_years.FACT).select(*C.FACT_COLUMNS, "Year")


def tally_change_reasons(spark: SparkSession, data_dir: str, since="2024-03-01 06:00:00") -> DataFrame:
    """Why the medal tally over all deliveries differs from that over those up to ``since``."""
    first = write_table(athletes.prepared_with_first_load(entries(spark, data_dir)), f"{work_dir(spark, 'tally')}/entries")
    is_new = F.col(C.LOAD_DATE) > ts_literal(since)
    profiles = lambda rows: athletes.latest_profiles(athletes.imputed_entries(rows))
    return reports.tally_changes(first, profiles(first.where(~is_new)), profiles(first), is_new)


def prune_superseded_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """The snapshot replay with only the newest versions of the dimension kept; one row per version."""
    from starforge.plans.replay import replay_keeping_newest

    return replay_keeping_newest(
        spark, source(spark, data_dir, "athlete_snapshots"), versions(spark, data_dir), work_dir(spark, "pruned-replay"), keep
    )[0]


def scd2_merge_in_buckets(spark: SparkSession, data_dir: str, snapshot_ts=SNAPSHOT_TS) -> DataFrame:
    """The type 2 load of one snapshot into a dimension stored so that only touched buckets are rewritten."""
    store = History(Releases(spark, work_dir(spark, "scd2-buckets")), "dim_athlete", C.ATHLETE_SPEC)
    store.begin(versions(spark, data_dir))
    store.merge(_snapshot(spark, data_dir, snapshot_ts).rows, snapshot_ts)
    return store.read()


def event_programme_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each event was on the programme: its unbroken runs of editions and the gaps between them."""
    return trends.programme_runs(entries(spark, data_dir))


def merge_duplicate_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes registered under several IDs, with a common person ID."""
    distinct = cleanse.drop_null_keys(cleanse.dedupe_rows(entries(spark, data_dir), C.ENTRY_COLUMNS), ["ID"])
    return identity.merge_duplicate_ids(cleanse.lenient_ints(distinct, C.BODY_COLUMNS))


def trace_delivered_lines(spark: SparkSession, data_dir: str, load_ts=LOAD_TS) -> DataFrame:
    """Every delivered line with the fact row it became in a whole load, or why it became none."""
    lines, root = entry_lines(spark, data_dir), work_dir(spark, "traced-load")
    warehouse.run_warehouse_load(spark, lines, root, load_ts, prior_dimensions(spark, data_dir))
    return trace.trace_lines(lines, *[warehouse.gold_table(spark, root, d) for d in warehouse.DIMENSIONS])


def estimate_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed entries with missing ages, heights and weights estimated for each athlete."""
    return estimates.estimate_measures(athletes.prepared_entries(entries(spark, data_dir)))
