"""Reports over cleansed entries, raw deliveries and the athlete dimension.

Every report aggregates before it joins: entries are first reduced to one row per athlete
and year (or per group of interest), so a placeholder athlete holding a large share of
the entries is collapsed by map-side partial aggregation instead of being joined or
sorted row by row.  Only report-sized tables are ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import (
    ATHLETE_KEY, BODY_COLUMNS, CURRENT_FLAG, ENTRY_COLUMNS, EVENT_KEY, GAME_KEY, LATEST_PROFILE_ORDER,
    LOAD_DATE, NO_MEDAL, PROFILE_COLUMNS, TRACKED_COLUMNS, VALID_FROM, VALID_TO,
)
from starforge.functions.scalars import differs, is_medal, lenient_int, ts_literal
from starforge.operators.cleanse import latest_per_key

MEDAL_COLOURS = ["Gold", "Silver", "Bronze"]


def _medal_count() -> F.Column:
    return F.sum(F.when(is_medal("Medal", NO_MEDAL), 1).otherwise(0)).cast("long")


def _profile_struct() -> F.Column:
    rest = [c for c in PROFILE_COLUMNS if c != "ID" and c not in LATEST_PROFILE_ORDER]
    return F.struct(*[F.col(c) for c in LATEST_PROFILE_ORDER + rest])


def medal_tally(clean: DataFrame, by_profile: str = "NOC", by_entry: str = "Year") -> DataFrame:
    """Entries and medals per (profile attribute, entry attribute).

    Each entry is attributed to its athlete's latest profile (the current type 2 version
    of a first load).  Plan: one partial aggregate per (ID, Year) that also keeps that
    group's greatest profile; the latest profile per ID is the max of those over a window
    partitioned by ID, whose partitions hold one row per year of an athlete (small even
    for a placeholder ID that holds many entries); a final small aggregate gives the
    tally.  The entries are shuffled once.
    """
    per = clean.groupBy("ID", by_entry).agg(
        F.count(F.lit(1)).alias("_entries"), _medal_count().alias("_medals"), F.max(_profile_struct()).alias("_best")
    )
    joined = per.withColumn("_latest", F.max("_best").over(Window.partitionBy("ID")))
    return joined.groupBy(F.col(f"_latest.{by_profile}").alias(by_profile), F.col(by_entry)).agg(
        F.sum("_entries").cast("long").alias("entries"), F.sum("_medals").cast("long").alias("medals")
    )


def tally_changes(entries: DataFrame, old_profiles: DataFrame, new_profiles: DataFrame, is_new: Column) -> DataFrame:
    """Why a medal tally moved, per country code and year: (NOC, Year, reason, entries, medals).

    ``entries`` are those of the new tally, ``is_new`` holds for those the old one lacked, and
    the profiles (one per ID) give each athlete's country in either.  An old entry whose athlete
    changed country is 'moved_out' of the old one, with negative numbers, and 'moved_in' to the
    new one.  Entries are summed per athlete and year before they meet the profiles.
    """
    per = entries.groupBy("ID", "Year", is_new.alias("_new")).agg(
        F.count(F.lit(1)).alias("_entries"), _medal_count().alias("_medals"))
    country = lambda profiles, name: profiles.select("ID", F.col("NOC").alias(name))
    both = per.join(country(new_profiles, "_to"), "ID", "left").join(country(old_profiles, "_from"), "ID", "left")
    part = lambda reason, noc, sign: F.struct(F.lit(reason).alias("reason"), F.col(noc).alias("NOC"), F.lit(sign).alias("sign"))
    moved = F.when(~F.col("_from").eqNullSafe(F.col("_to")), F.array(part("moved_in", "_to", 1), part("moved_out", "_from", -1)))
    reasons = F.when(F.col("_new"), F.array(part("new", "_to", 1))).otherwise(moved)
    return both.select("Year", "_entries", "_medals", F.explode(reasons).alias("r")).groupBy("r.NOC", "Year", "r.reason").agg(
        F.sum(F.col("_entries") * F.col("r.sign")).cast("long").alias("entries"),
        F.sum(F.col("_medals") * F.col("r.sign")).cast("long").alias("medals"),
    )


def star_tally(fact: DataFrame, dim_athlete: DataFrame, dim_game: DataFrame,
               by_athlete: str = "NOC", by_game: str = "Year") -> DataFrame:
    """Entries and medals per (athlete attribute, edition attribute) read from the star schema.

    The fact is first reduced to one row per (athlete_key, game_key), so the joins see one
    row per athlete and edition; the athlete side is the current version of each key.
    """
    per = fact.groupBy(ATHLETE_KEY, GAME_KEY).agg(
        F.count(F.lit(1)).alias("_entries"), F.sum("medal_count").alias("_medals")
    )
    athletes = dim_athlete.filter(F.col(CURRENT_FLAG)).select(ATHLETE_KEY, by_athlete)
    games = dim_game.select(GAME_KEY, by_game)
    joined = per.join(athletes, ATHLETE_KEY, "left").join(games, GAME_KEY, "left")
    return joined.groupBy(by_athlete, by_game).agg(
        F.sum("_entries").cast("long").alias("entries"), F.sum("_medals").cast("long").alias("medals")
    )


def medal_tally_by_sport_edition(clean: DataFrame) -> DataFrame:
    """Entries, distinct athletes and medals of each colour per (Year, Season, City, Sport).

    Distinct athletes come from a first aggregate per group and ID, so no row-level
    distinct expansion is needed.
    """
    keys = ["Year", "Season", "City", "Sport"]
    colour = {c: F.sum(F.when(F.col("Medal") == c, 1).otherwise(0)) for c in MEDAL_COLOURS}
    per = clean.groupBy(*keys, "ID").agg(
        F.count(F.lit(1)).alias("_entries"),
        *[v.alias(f"_{k.lower()}") for k, v in colour.items()],
        _medal_count().alias("_medals"),
    )
    return per.groupBy(*keys).agg(
        F.sum("_entries").cast("long").alias("entries"),
        F.count(F.lit(1)).cast("long").alias("athletes"),
        *[F.sum(f"_{k.lower()}").cast("long").alias(k.lower()) for k in MEDAL_COLOURS],
        F.sum("_medals").cast("long").alias("medals"),
    )


def noc_medal_table(clean: DataFrame) -> DataFrame:
    """Countries ranked within each edition by gold, then silver, then bronze entries.

    Ties share a rank (1, 2, 2, 4).  The ranking window is partitioned by edition and sees
    one row per country, so its partitions are small.
    """
    medals = clean.filter(F.col("Medal").isin(*MEDAL_COLOURS))
    counts = medals.groupBy("Year", "Season", "NOC").agg(
        *[F.count_if(F.col("Medal") == c).cast("long").alias(c.lower()) for c in MEDAL_COLOURS]
    )
    w = Window.partitionBy("Year", "Season").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return counts.select(
        "Year", "Season", "NOC", "gold", "silver", "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).cast("long").alias("total"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def top_medalists(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` athletes with most medal entries (then gold, then ID), with current profile.

    The top-n is taken per partition and merged (a bounded sort); the profile lookup is
    restricted to those ``n`` IDs by a broadcast semi join of at most ``n`` rows.
    """
    per = clean.groupBy("ID").agg(
        _medal_count().alias("medals"),
        F.count_if(F.col("Medal") == "Gold").cast("long").alias("gold"),
    )
    top = per.filter(F.col("medals") > 0).orderBy(F.desc("medals"), F.desc("gold"), F.asc("ID")).limit(n)
    ids = clean.join(F.broadcast(top.select("ID")), "ID", "left_semi")
    profiles = latest_per_key(ids, ["ID"], LATEST_PROFILE_ORDER, PROFILE_COLUMNS)
    w = Window.orderBy(F.desc("medals"), F.desc("gold"), F.asc("ID"))
    return (
        top.join(F.broadcast(profiles.select("ID", "Name", "NOC")), "ID", "left")
        .select(
            F.row_number().over(w).cast("int").alias("position"),
            F.col("ID").cast("long").alias("ID"), "Name", "NOC", "medals", "gold",
        )
    )


def athlete_career_summary(clean: DataFrame) -> DataFrame:
    """Per athlete: first and last year, editions, events, entries and medals.

    Editions count distinct non-null (Year, Season); events count distinct (Event, Sport)
    with nulls as values.
    """
    return clean.groupBy("ID").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_distinct("Year", "Season").cast("long").alias("editions"),
        F.count_distinct(F.struct("Event", "Sport")).cast("long").alias("events"),
        F.count(F.lit(1)).cast("long").alias("entries"),
        _medal_count().alias("medals"),
    ).select(F.col("ID").cast("long").alias("ID"), "first_year", "last_year", "editions", "events", "entries", "medals")


def ambiguous_names(clean: DataFrame, name_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Names (non-null) used with more than one distinct non-null value of ``value_col``.

    Entries are pre-aggregated per (name, value), so each group collects only distinct
    values, sorted by binary order.
    """
    pairs = clean.groupBy(*name_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    named = pairs
    for c in name_cols:
        named = named.filter(F.col(c).isNotNull())
    grouped = named.groupBy(*name_cols).agg(
        F.sort_array(F.collect_list(value_col)).alias(out_col),
        F.sum("_n").cast("long").alias("entries"),
    )
    return grouped.filter(F.size(out_col) > 1)


def ambiguous_event_names(clean: DataFrame) -> DataFrame:
    return ambiguous_names(clean, ["Event"], "Sport", "sports").select("Event", "sports", "entries")


def ambiguous_editions(clean: DataFrame) -> DataFrame:
    return ambiguous_names(clean, ["Year", "Season"], "City", "cities").select("Year", "Season", "cities", "entries")


def athlete_profile_conflicts(clean: DataFrame) -> DataFrame:
    """IDs recorded with more than one distinct non-null Name or Sex (exact comparison)."""
    def distinct_values(col: str, out: str) -> DataFrame:
        pairs = clean.filter(F.col(col).isNotNull()).select("ID", col).distinct()
        return pairs.groupBy("ID").agg(F.sort_array(F.collect_list(col)).alias(out))

    entries = clean.groupBy("ID").agg(F.count(F.lit(1)).cast("long").alias("entries"))
    joined = entries.join(distinct_values("Name", "names"), "ID", "left").join(distinct_values("Sex", "sexes"), "ID", "left")
    empty = F.array().cast("array<string>")
    out = joined.select(
        F.col("ID").cast("long").alias("ID"),
        F.coalesce("names", empty).alias("names"),
        F.coalesce("sexes", empty).alias("sexes"),
        "entries",
    )
    return out.filter((F.size("names") > 1) | (F.size("sexes") > 1))


def approx_distinct_athletes(entries: DataFrame, by: str = "NOC", lg_k: int = 12) -> DataFrame:
    """Estimated distinct IDs per ``by`` from a mergeable HLL sketch per group.

    A distinct count does not change when rows repeat, so this runs on the entries with
    only the null-ID filter and the code normalisation, reading two columns, no dedupe.
    """
    sketches = athlete_sketches(entries, [by], lg_k)
    return estimate_sketches(sketches, [by])


def athlete_sketches(entries: DataFrame, by: list[str], lg_k: int = 12) -> DataFrame:
    """One HLL sketch of IDs per group; sketches of several deliveries can be merged."""
    return entries.filter(F.col("ID").isNotNull()).groupBy(*by).agg(
        F.hll_sketch_agg(F.col("ID"), lg_k).alias("sketch")
    )


def estimate_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Merge sketches per group and estimate the distinct count."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("athletes")
    )


def delivery_athlete_estimates(entries: DataFrame, by: str = "NOC", lg_k: int = 12) -> DataFrame:
    """Per (``by``, delivery): estimated distinct IDs in that delivery and in all deliveries so far.

    One HLL sketch is built per group and delivery; the running total is a union of those
    sketches over a window ordered by delivery time, whose partitions hold one row per
    delivery of a group.  A new delivery only needs its own sketch merged into the last
    union, so the count can be kept current without rescanning older deliveries.
    """
    sketches = entries.filter(F.col("ID").isNotNull()).groupBy(by, LOAD_DATE).agg(
        F.hll_sketch_agg(F.col("ID"), lg_k).alias("_sketch")
    )
    so_far = Window.partitionBy(by).orderBy(LOAD_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(
        by, LOAD_DATE,
        F.hll_sketch_estimate("_sketch").cast("long").alias("athletes_delivered"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(so_far)).cast("long").alias("athletes_to_date"),
    )


def approx_body_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of Height and Weight per (Sport, Sex), with exact counts."""
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = prepared.groupBy("Sport", "Sex").agg(
        F.count("Height").cast("long").alias("n_height"),
        F.count("Weight").cast("long").alias("n_weight"),
        F.percentile_approx("Height", qs, accuracy).alias("_h"),
        F.percentile_approx("Weight", qs, accuracy).alias("_w"),
    )
    return agg.select(
        "Sport", "Sex", "n_height", "n_weight",
        *[F.col("_h")[i].cast("int").alias(f"h_p{p}") for i, p in enumerate([25, 50, 75])],
        *[F.col("_w")[i].cast("int").alias(f"w_p{p}") for i, p in enumerate([25, 50, 75])],
    )


def late_delivery_report(entries: DataFrame) -> DataFrame:
    """Per edition, the deliveries that came after the edition was first delivered.

    Entries are first counted per (edition, delivery); the first delivery per edition is
    a window over that small table.
    """
    keys = ["Year", "Season", "City"]
    counts = entries.groupBy(*keys, LOAD_DATE).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    first = F.min(LOAD_DATE).over(Window.partitionBy(*keys))
    return (
        counts.withColumn("first_load", first)
        .filter(F.col(LOAD_DATE) > F.col("first_load"))
        .select(
            *keys, LOAD_DATE, "first_load", "rows",
            F.timestamp_diff("DAY", F.col("first_load"), F.col(LOAD_DATE)).cast("int").alias("days_late"),
        )
    )


def entry_quality_profile(entries: DataFrame, columns: list[str] = ENTRY_COLUMNS) -> DataFrame:
    """Per delivery and raw column: rows, nulls, 'NA' markers, unparseable numbers, codes
    not upper-case and distinct values.

    The columns are unpivoted to (delivery, column, value) and counted in one aggregate;
    the distinct count is a two-level aggregate whose first level collapses repeats on
    the map side.
    """
    as_text = entries.select(LOAD_DATE, *[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([LOAD_DATE], columns, "column_name", "value")
    v = F.col("value")
    body = F.col("column_name").isin(*BODY_COLUMNS)
    return long.groupBy(LOAD_DATE, "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(v.isNull()).cast("long").alias("nulls"),
        F.count_if(v == F.lit(NO_MEDAL)).cast("long").alias("na_text"),
        F.count_if(body & v.isNotNull() & lenient_int(v).isNull()).cast("long").alias("unparseable"),
        F.count_if((F.col("column_name") == "NOC") & v.isNotNull() & (F.upper(v) != v)).cast("long").alias("not_upper"),
        F.count_distinct(v).cast("long").alias("distinct_values"),
    )


QUARANTINE_RULES = ["bad_number", "bad_sex", "edition_null", "event_null", "id_null"]


def quarantine_reasons(entries: DataFrame) -> F.Column:
    """Sorted names of the rules a raw entry breaks; empty when it can be loaded."""
    bad_number = None
    for c in BODY_COLUMNS:
        cond = F.col(c).isNotNull() & (F.col(c) != F.lit(NO_MEDAL)) & lenient_int(c).isNull()
        bad_number = cond if bad_number is None else bad_number | cond
    checks = {
        "bad_number": bad_number,
        "bad_sex": F.col("Sex").isNotNull() & ~F.upper(F.col("Sex")).isin("M", "F"),
        "edition_null": F.col("Year").isNull() | F.col("Season").isNull() | F.col("City").isNull(),
        "event_null": F.col("Sport").isNull() | F.col("Event").isNull(),
        "id_null": F.col("ID").isNull(),
    }
    flagged = F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_RULES])
    return F.filter(flagged, lambda r: r.isNotNull())


def split_quarantine(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reasons``) from one pass of rule checks."""
    tagged = entries.withColumn("reasons", quarantine_reasons(entries))
    return (
        tagged.filter(F.size("reasons") == 0).drop("reasons"),
        tagged.filter(F.size("reasons") > 0),
    )


def fact_orphan_report(keyed: DataFrame) -> DataFrame:
    """Entries whose dimension lookup missed, per surrogate key and natural key text."""
    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    misses = F.array(
        F.when(F.col(ATHLETE_KEY).isNull(), F.struct(F.lit(ATHLETE_KEY).alias("key_name"), text("ID").alias("natural_key"))),
        F.when(
            F.col(EVENT_KEY).isNull(),
            F.struct(F.lit(EVENT_KEY).alias("key_name"), F.concat_ws(" | ", text("Event"), text("Sport")).alias("natural_key")),
        ),
        F.when(
            F.col(GAME_KEY).isNull(),
            F.struct(
                F.lit(GAME_KEY).alias("key_name"),
                F.concat_ws(" | ", text("Year"), text("Season"), text("City")).alias("natural_key"),
            ),
        ),
    )
    exploded = keyed.select(F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("_m"))
    return exploded.groupBy("_m.key_name", "_m.natural_key").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def fact_completeness(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing entry and fact counts and medal totals."""
    e = clean.agg(F.count(F.lit(1)).cast("long").alias("entries"), _medal_count().alias("entry_medals"))
    f = fact.agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.coalesce(F.sum("medal_count"), F.lit(0)).cast("long").alias("fact_medals"),
    )
    both = e.crossJoin(f)
    return both.select(
        "entries", "fact_rows", "entry_medals", "fact_medals",
        ((F.col("entries") == F.col("fact_rows")) & (F.col("entry_medals") == F.col("fact_medals"))).alias("passed"),
    )


def version_change_log(dim: DataFrame, keys: list[str] = ["ID"], key: str = ATHLETE_KEY,
                       tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """For each version with a predecessor: which tracked attributes changed from it."""
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM).asc_nulls_first(), F.col(key).asc_nulls_first())
    prev = dim.select(
        *keys, F.col(key), F.col(VALID_FROM),
        F.lag(key).over(w).alias("prev_key"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
        *[F.col(c) for c in tracked],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
    )
    changed = F.filter(
        F.array(*[F.when(differs(F.col(c), F.col(f"_prev_{c}")), F.lit(c)) for c in tracked]),
        lambda x: x.isNotNull(),
    )
    return prev.filter("_has_prev").select(
        *[F.col(k).cast("long").alias(k) for k in keys], F.col(key).cast("long").alias(key),
        F.col("prev_key").cast("long").alias("prev_key"), VALID_FROM, changed.alias("changed"),
    )


def version_asof(dim: DataFrame, at, keys: list[str] = ["ID"], key: str = ATHLETE_KEY) -> DataFrame:
    """Each member's version valid at ``at`` (latest valid_from, then largest key).

    Picked with a per-member max over a struct, a partial aggregate.
    """
    t = ts_literal(at)
    valid = dim.filter((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))))
    cols = dim.columns
    others = [c for c in cols if c not in keys]
    order = [VALID_FROM, key] + [c for c in others if c not in (VALID_FROM, key)]
    best = valid.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order]).select(*cols)


def repair_multiple_current(dim: DataFrame, keys: list[str] = ["ID"], key: str = ATHLETE_KEY) -> tuple[DataFrame, DataFrame]:
    """(repaired dimension, removed rows): keep one current version per member.

    The survivor is the latest valid_from, then the largest key; it is found with a
    per-member max, and the other current rows are removed by an anti join on the
    (unique) surrogate key.
    """
    cur = dim.filter(F.col(CURRENT_FLAG))
    keep = cur.groupBy(*keys).agg(F.max(F.struct(F.col(VALID_FROM), F.col(key))).alias("_b")).select(
        F.col(f"_b.{key}").alias(key)
    )
    removed = cur.join(keep, key, "left_anti").select(*dim.columns)
    repaired = dim.join(removed.select(key), key, "left_anti").select(*dim.columns)
    return repaired, removed


def versions_by_load(dim: DataFrame, keys: list[str] = ["ID"], key: str = ATHLETE_KEY) -> DataFrame:
    """Per load time: versions opened, versions closed and distinct members touched.

    Load time is ``valid_from`` for an opened version and ``valid_to`` for a closed one;
    both events are stacked into one column and counted in a single aggregate.
    """
    events = dim.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(VALID_FROM).alias("load_ts"), F.lit(1).alias("_opened"), F.lit(0).alias("_closed")),
                F.struct(F.col(VALID_TO).alias("load_ts"), F.lit(0).alias("_opened"), F.lit(1).alias("_closed")),
            )
        ).alias("_e"),
    ).filter(F.col("_e.load_ts").isNotNull())
    return events.groupBy(F.col("_e.load_ts").alias("load_ts")).agg(
        F.sum("_e._opened").cast("long").alias("opened"),
        F.sum("_e._closed").cast("long").alias("closed"),
        F.count_distinct(*keys).cast("long").alias("athletes"),
    )


def member_key_drift(old: DataFrame, new: DataFrame, keys: list[str], key: str, usage: DataFrame) -> DataFrame:
    """Members whose surrogate key differs between two builds of a rebuilt dimension.

    change: 'moved' (key changed), 'new' (only in the new build) or 'gone' (only in the
    old one); members keeping their key are left out.  entries: rows of ``usage`` (the
    entries the fact is built from) holding that member, so the rows whose fact key moves.
    Natural keys are matched null-safely.
    """
    o = old.select(*keys, F.col(key).alias("old_key")).alias("_o")
    n = new.select(*keys, F.col(key).alias("new_key")).alias("_n")
    cond = [F.col(f"_o.{k}").eqNullSafe(F.col(f"_n.{k}")) for k in keys]
    both = o.join(n, cond, "full_outer").select(
        *[F.coalesce(F.col(f"_n.{k}"), F.col(f"_o.{k}")).alias(k) for k in keys],
        F.col("_o.old_key").cast("long").alias("old_key"),
        F.col("_n.new_key").cast("long").alias("new_key"),
    )
    change = (
        F.when(F.col("old_key").isNull(), F.lit("new"))
        .when(F.col("new_key").isNull(), F.lit("gone"))
        .when(F.col("old_key") != F.col("new_key"), F.lit("moved"))
    )
    drift = both.withColumn("change", change).filter(F.col("change").isNotNull())
    counts = usage.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("entries")).alias("_u")
    d = drift.alias("_d")
    ucond = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_u.{k}")) for k in keys]
    return d.join(counts, ucond, "left").select(
        *[F.col(f"_d.{k}").alias(k) for k in keys], "old_key", "new_key", "change",
        F.coalesce(F.col("_u.entries"), F.lit(0)).cast("long").alias("entries"),
    )
