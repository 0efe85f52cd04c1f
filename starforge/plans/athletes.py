"""The athlete-results warehouse, composed from the generic operators.

These functions are pure DataFrame transformations; storage is handled by
:mod:`starforge.plans.warehouse`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import (
    ATHLETE_KEY, ATHLETE_SPEC, BODY_COLUMNS, ENTRY_COLUMNS, EVENT_COLUMNS, EVENT_KEY, EVENT_SPEC,
    GAME_COLUMNS, GAME_KEY, GAME_SPEC, LATEST_PROFILE_ORDER, LOAD_DATE, NO_MEDAL, PROFILE_COLUMNS,
)
from starforge.operators import cleanse, fact, scd


def prepared_entries(raw: DataFrame) -> DataFrame:
    """Raw entries deduplicated, with null IDs dropped, codes upper-cased, missing medals
    marked 'NA' and body measures as integers; not yet imputed."""
    return cleanse.prepare_entries(raw, ENTRY_COLUMNS, ["ID"], ["NOC"], {"Medal": NO_MEDAL}, BODY_COLUMNS)


def prepared_with_first_load(raw: DataFrame) -> DataFrame:
    """The prepared entries, each with the time of the first delivery that held it.

    Those first delivered up to some time are the prepared entries of all deliveries so far.
    """
    first = raw.groupBy(*ENTRY_COLUMNS).agg(F.min(LOAD_DATE).alias(LOAD_DATE))
    return cleanse.prepare_entries(first, [*ENTRY_COLUMNS, LOAD_DATE], ["ID"], ["NOC"], {"Medal": NO_MEDAL}, BODY_COLUMNS)


def entry_means(raw: DataFrame) -> DataFrame:
    """One row: means of Age, Height and Weight over the prepared entries, and their fills."""
    return cleanse.column_means(prepared_entries(raw), BODY_COLUMNS)


def clean_entries(raw: DataFrame, fills: Mapping[str, int | None] | None = None) -> DataFrame:
    """The cleansed, imputed entries that feed every dimension and the fact.

    ``fills`` fixes the imputation value of a body column (None: use its rounded mean),
    so a shifting mean need not re-version every imputed athlete.
    """
    return imputed_entries(prepared_entries(raw), fills)


def imputed_entries(prepared: DataFrame, fills: Mapping[str, int | None] | None = None) -> DataFrame:
    """Prepared entries with their missing body measures filled, as :func:`clean_entries` gives them."""
    return cleanse.impute_mean(prepared, BODY_COLUMNS, fills).select(*ENTRY_COLUMNS)


def latest_profiles(clean: DataFrame) -> DataFrame:
    """One profile per athlete: the entry greatest by Year, Season and the profile columns."""
    return cleanse.latest_per_key(clean, ["ID"], LATEST_PROFILE_ORDER, PROFILE_COLUMNS)


def athlete_members(clean: DataFrame) -> DataFrame:
    return cleanse.extract_entity(clean, PROFILE_COLUMNS)


def event_members(clean: DataFrame) -> DataFrame:
    return cleanse.extract_entity(clean, EVENT_COLUMNS)


def game_members(clean: DataFrame) -> DataFrame:
    return cleanse.extract_entity(clean, GAME_COLUMNS)


def load_athlete_dimension(clean: DataFrame, existing: DataFrame | None, load_ts, start_after: int | None = None) -> DataFrame:
    """Type 2 load from the latest profile per athlete; a first load when ``existing`` is None.

    See :func:`starforge.operators.scd.scd2_merge` for ``start_after``.
    """
    snapshot = latest_profiles(clean)
    if existing is None:
        return scd.scd2_initial(snapshot, ATHLETE_SPEC, load_ts)
    return scd.scd2_merge(existing, snapshot, ATHLETE_SPEC, load_ts, start_after).dimension


def load_event_dimension(clean: DataFrame, load_ts) -> DataFrame:
    """Type 1 rebuild from the distinct (Event, Sport) pairs; prior keys are not kept."""
    return scd.scd1_refresh(clean.select(*EVENT_COLUMNS), EVENT_SPEC, load_ts)


def load_game_dimension(clean: DataFrame, existing: DataFrame | None, load_ts) -> DataFrame:
    """Type 0 load: append unseen editions; a first load when ``existing`` is None."""
    members = clean.select(*GAME_COLUMNS)
    if existing is None:
        return scd.scd0_initial(members, GAME_SPEC, load_ts)
    return scd.scd0_append(existing, members, GAME_SPEC, load_ts)


def with_athlete_key(clean: DataFrame, dim_athlete: DataFrame) -> DataFrame:
    keyed = fact.lookup_athlete_key(clean, dim_athlete, ["ID"], ATHLETE_KEY)
    return keyed.select(*ENTRY_COLUMNS, ATHLETE_KEY)


def with_member_keys(clean: DataFrame, dim_event: DataFrame, dim_game: DataFrame) -> DataFrame:
    keyed = fact.lookup_member_key(clean, dim_game, GAME_COLUMNS, GAME_KEY)
    keyed = fact.lookup_member_key(keyed, dim_event, EVENT_COLUMNS, EVENT_KEY)
    return keyed.select(*ENTRY_COLUMNS, EVENT_KEY, GAME_KEY)


def keyed_entries(clean: DataFrame, dim_athlete: DataFrame, dim_event: DataFrame, dim_game: DataFrame) -> DataFrame:
    """Entries with all three surrogate keys (null on a miss), one row per entry.

    The small member dimensions are joined first, so that when they are broadcast the
    entries are shuffled at most once, for the athlete lookup.
    """
    keyed = with_member_keys(clean, dim_event, dim_game)
    keyed = fact.lookup_athlete_key(keyed, dim_athlete, ["ID"], ATHLETE_KEY)
    return keyed.select(*ENTRY_COLUMNS, ATHLETE_KEY, EVENT_KEY, GAME_KEY)


FACT_KEYS = [ATHLETE_KEY, EVENT_KEY, GAME_KEY]


def create_fact(clean: DataFrame, dim_athlete: DataFrame, dim_event: DataFrame, dim_game: DataFrame,
                load_ts, extra: list[str] | None = None) -> DataFrame:
    """Fact rows: three surrogate keys, the medal, a 0/1 medal count and the load stamp."""
    keyed = keyed_entries(clean, dim_athlete, dim_event, dim_game)
    out = fact.build_fact(keyed, FACT_KEYS + list(extra or []), load_ts)
    return out.select(*FACT_KEYS, "Medal", "medal_count", "date_insert", *(extra or []))


def create_fact_asof(raw: DataFrame, dim_athlete: DataFrame, dim_event: DataFrame, dim_game: DataFrame,
                     load_ts) -> DataFrame:
    """Fact rows with the athlete version that was valid when each result was first delivered,
    so a later change of country does not take old medals along."""
    entries = raw.where(F.col("ID").isNotNull()).groupBy(*ENTRY_COLUMNS).agg(F.min(LOAD_DATE).alias("delivered"))
    entries = cleanse.fill_constants(entries, {"Medal": NO_MEDAL})
    keyed = fact.lookup_member_key(entries, dim_game, GAME_COLUMNS, GAME_KEY)
    keyed = fact.lookup_member_key(keyed, dim_event, EVENT_COLUMNS, EVENT_KEY)
    keyed = fact.lookup_key_at(keyed, dim_athlete, ["ID"], ATHLETE_KEY, "delivered")
    return fact.build_fact(keyed, FACT_KEYS + ["delivered"], load_ts).select(
        *FACT_KEYS, "Medal", "medal_count", "delivered", "date_insert"
    )


def athlete_snapshot_batch(snapshots: DataFrame, snapshot_ts) -> scd.Snapshot:
    """One snapshot batch of athlete master data, reduced to one row per ID."""
    return scd.snapshot_batch(snapshots, ["ID"], PROFILE_COLUMNS, "snapshot_ts", snapshot_ts)


def with_medal_count(clean: DataFrame) -> DataFrame:
    return fact.presence_flag(clean).select(*ENTRY_COLUMNS, F.col("medal_count"))
