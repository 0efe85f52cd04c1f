"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is an independent, plain-SQL statement of one job's result over the source
tables registered as views under their own names (athlete_entries, athlete_snapshots,
athlete_versions, event_keys, game_keys, entry_files).  The test suite runs them in
DuckDB and compares the Spark jobs with them row for row.  Jobs whose result is
approximate, iterative or depends on CSV parsing are checked by other tests instead.
"""

from __future__ import annotations

import re

from starforge.config import ENTRY_COLUMNS

SNAPSHOT_TS = "TIMESTAMP '2024-01-01 00:00:00'"
LOAD_TS = "TIMESTAMP '2024-04-01 00:00:00'"
AS_OF = "TIMESTAMP '2023-07-01 00:00:00'"

_ENTRY_COLS = ", ".join(ENTRY_COLUMNS)


def lenient(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim(CAST({c} AS VARCHAR)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DOUBLE)) AS INTEGER) END"
    )


_MEDAL = "CASE WHEN Medal IS NOT NULL AND Medal <> 'NA' THEN 1 ELSE 0 END"

# Cleansing steps as common table expressions: deduplicated, prepared (not imputed),
# the means, and the cleansed entries.
PREPARED_CTE = f"""
deduped AS (SELECT DISTINCT {_ENTRY_COLS} FROM athlete_entries),
prepared AS (
  SELECT ID, Name, Sex, {lenient('Age')} AS Age, {lenient('Height')} AS Height,
         {lenient('Weight')} AS Weight, Team, upper(NOC) AS NOC, Year, Season, City, Sport, Event,
         coalesce(Medal, 'NA') AS Medal
  FROM deduped WHERE ID IS NOT NULL),
means AS (
  SELECT avg(Age) AS age_mean, avg(Height) AS height_mean, avg(Weight) AS weight_mean,
         CAST(round(avg(Age)) AS INTEGER) AS age_fill, CAST(round(avg(Height)) AS INTEGER) AS height_fill,
         CAST(round(avg(Weight)) AS INTEGER) AS weight_fill
  FROM prepared)"""

CLEAN_CTE = PREPARED_CTE + """,
clean AS (
  SELECT ID, Name, Sex, coalesce(Age, age_fill) AS Age, coalesce(Height, height_fill) AS Height,
         coalesce(Weight, weight_fill) AS Weight, Team, NOC, Year, Season, City, Sport, Event, Medal
  FROM prepared CROSS JOIN means)"""

LATEST_CTE = CLEAN_CTE + """,
latest AS (
  SELECT ID, Name, Sex, Age, Height, Weight, Team, NOC FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY Year DESC NULLS LAST, Season DESC NULLS LAST,
      Name DESC NULLS LAST, Sex DESC NULLS LAST, Age DESC NULLS LAST, Height DESC NULLS LAST,
      Weight DESC NULLS LAST, Team DESC NULLS LAST, NOC DESC NULLS LAST) AS rn
    FROM clean) WHERE rn = 1)"""

DEDUPE_ROWS_SQL = f"SELECT DISTINCT {_ENTRY_COLS} FROM athlete_entries"

DROP_NULL_KEYS_SQL = "SELECT * FROM athlete_entries WHERE ID IS NOT NULL"

UPPER_CODES_SQL = "SELECT * REPLACE (upper(NOC) AS NOC) FROM athlete_entries"

FILL_CONSTANTS_SQL = "SELECT * REPLACE (coalesce(Medal, 'NA') AS Medal) FROM athlete_entries"

LENIENT_INT_SQL = (
    f"SELECT * REPLACE ({lenient('Age')} AS Age, {lenient('Height')} AS Height, "
    f"{lenient('Weight')} AS Weight) FROM athlete_entries"
)

COLUMN_MEANS_SQL = f"WITH {PREPARED_CTE} SELECT * FROM means"

IMPUTE_MEAN_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEAN_ENTRIES_SQL = IMPUTE_MEAN_SQL

EXTRACT_ATHLETES_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT ID, Name, Sex, Age, Height, Weight, Team, NOC FROM clean"

EXTRACT_EVENTS_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT Event, Sport FROM clean"

EXTRACT_GAMES_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT Year, Season, City FROM clean"

LATEST_PER_KEY_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

PRESENCE_FLAG_SQL = f"WITH {CLEAN_CTE} SELECT *, CAST({_MEDAL} AS INTEGER) AS medal_count FROM clean"

MEDAL_TALLY_SQL = f"""WITH {LATEST_CTE}
SELECT l.NOC, c.Year, CAST(count(*) AS BIGINT) AS entries, CAST(sum({_MEDAL.replace('Medal', 'c.Medal')}) AS BIGINT) AS medals
FROM clean c JOIN latest l ON c.ID = l.ID GROUP BY l.NOC, c.Year"""

_SINCE = "TIMESTAMP '2024-03-01 06:00:00'"


def _latest_ctes(rows: str, name: str) -> str:
    """The common table expressions down to the latest profiles, over some rows and under names of their own."""
    text = LATEST_CTE.replace("FROM athlete_entries", f"FROM athlete_entries WHERE {rows}")
    return re.sub(r"\b(deduped|prepared|means|clean|latest)\b", rf"\1_{name}", text)


TALLY_CHANGE_REASONS_SQL = f"""WITH {_latest_ctes(f'load_date <= {_SINCE}', 'old')}, {_latest_ctes('true', 'new')},
first AS (
  SELECT {_ENTRY_COLS}, min(load_date) > {_SINCE} AS is_new FROM athlete_entries WHERE ID IS NOT NULL GROUP BY ALL),
moved AS (
  SELECT f.Year, {_MEDAL} AS medal, f.is_new, n.NOC AS new_noc, o.NOC AS old_noc
  FROM first f LEFT JOIN latest_new n ON f.ID = n.ID LEFT JOIN latest_old o ON f.ID = o.ID),
parts AS (
  SELECT new_noc AS NOC, Year, 'new' AS reason, 1 AS sign, medal FROM moved WHERE is_new
  UNION ALL SELECT new_noc, Year, 'moved_in', 1, medal FROM moved WHERE NOT is_new AND new_noc IS DISTINCT FROM old_noc
  UNION ALL SELECT old_noc, Year, 'moved_out', -1, medal FROM moved WHERE NOT is_new AND new_noc IS DISTINCT FROM old_noc)
SELECT NOC, Year, reason, CAST(sum(sign) AS BIGINT) AS entries, CAST(sum(sign * medal) AS BIGINT) AS medals
FROM parts GROUP BY NOC, Year, reason"""

MEDAL_TALLY_STAR_SQL = f"""WITH {LATEST_CTE}
SELECT l.NOC, CASE WHEN c.Year IS NOT NULL AND c.Season IS NOT NULL AND c.City IS NOT NULL THEN c.Year END AS Year,
  CAST(count(*) AS BIGINT) AS entries, CAST(sum({_MEDAL.replace('Medal', 'c.Medal')}) AS BIGINT) AS medals
FROM clean c LEFT JOIN latest l ON c.ID = l.ID GROUP BY 1, 2"""

MEDAL_TALLY_BY_SPORT_EDITION_SQL = f"""WITH {CLEAN_CTE}
SELECT Year, Season, City, Sport, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT ID) AS BIGINT) AS athletes,
  CAST(count(*) FILTER (WHERE Medal = 'Gold') AS BIGINT) AS gold,
  CAST(count(*) FILTER (WHERE Medal = 'Silver') AS BIGINT) AS silver,
  CAST(count(*) FILTER (WHERE Medal = 'Bronze') AS BIGINT) AS bronze,
  CAST(sum({_MEDAL}) AS BIGINT) AS medals
FROM clean GROUP BY Year, Season, City, Sport"""

NOC_MEDAL_TABLE_SQL = f"""WITH {CLEAN_CTE},
counts AS (
  SELECT Year, Season, NOC,
    CAST(count(*) FILTER (WHERE Medal = 'Gold') AS BIGINT) AS gold,
    CAST(count(*) FILTER (WHERE Medal = 'Silver') AS BIGINT) AS silver,
    CAST(count(*) FILTER (WHERE Medal = 'Bronze') AS BIGINT) AS bronze
  FROM clean WHERE Medal IN ('Gold', 'Silver', 'Bronze') GROUP BY Year, Season, NOC)
SELECT Year, Season, NOC, gold, silver, bronze, gold + silver + bronze AS total,
  CAST(rank() OVER (PARTITION BY Year, Season ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM counts"""

TOP_MEDALISTS_SQL = f"""WITH {LATEST_CTE},
per AS (SELECT ID, CAST(sum({_MEDAL}) AS BIGINT) AS medals, CAST(count(*) FILTER (WHERE Medal = 'Gold') AS BIGINT) AS gold
        FROM clean GROUP BY ID),
top AS (SELECT * FROM per WHERE medals > 0 ORDER BY medals DESC, gold DESC, ID ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.medals DESC, t.gold DESC, t.ID ASC) AS INTEGER) AS position,
  t.ID, l.Name, l.NOC, t.medals, t.gold
FROM top t LEFT JOIN latest l ON t.ID = l.ID"""

ATHLETE_CAREER_SUMMARY_SQL = f"""WITH {CLEAN_CTE}
SELECT ID, min(Year) AS first_year, max(Year) AS last_year,
  CAST(count(DISTINCT CASE WHEN Year IS NOT NULL AND Season IS NOT NULL THEN {{'y': Year, 's': Season}} END) AS BIGINT) AS editions,
  CAST(count(DISTINCT {{'e': Event, 's': Sport}}) AS BIGINT) AS events,
  CAST(count(*) AS BIGINT) AS entries, CAST(sum({_MEDAL}) AS BIGINT) AS medals
FROM clean GROUP BY ID"""

AMBIGUOUS_EVENT_NAMES_SQL = f"""WITH {CLEAN_CTE}
SELECT Event, list_sort(list(DISTINCT Sport) FILTER (WHERE Sport IS NOT NULL)) AS sports, CAST(count(*) AS BIGINT) AS entries
FROM clean WHERE Event IS NOT NULL GROUP BY Event HAVING count(DISTINCT Sport) > 1"""

AMBIGUOUS_EDITIONS_SQL = f"""WITH {CLEAN_CTE}
SELECT Year, Season, list_sort(list(DISTINCT City) FILTER (WHERE City IS NOT NULL)) AS cities, CAST(count(*) AS BIGINT) AS entries
FROM clean WHERE Year IS NOT NULL AND Season IS NOT NULL GROUP BY Year, Season HAVING count(DISTINCT City) > 1"""

ATHLETE_PROFILE_CONFLICTS_SQL = f"""WITH {CLEAN_CTE}
SELECT ID,
  coalesce(list_sort(list(DISTINCT Name) FILTER (WHERE Name IS NOT NULL)), []) AS names,
  coalesce(list_sort(list(DISTINCT Sex) FILTER (WHERE Sex IS NOT NULL)), []) AS sexes,
  CAST(count(*) AS BIGINT) AS entries
FROM clean GROUP BY ID HAVING count(DISTINCT Name) > 1 OR count(DISTINCT Sex) > 1"""

LATE_DELIVERY_REPORT_SQL = """
WITH counts AS (SELECT Year, Season, City, load_date, CAST(count(*) AS BIGINT) AS rows
                FROM athlete_entries GROUP BY Year, Season, City, load_date),
firsts AS (SELECT *, min(load_date) OVER (PARTITION BY Year, Season, City) AS first_load FROM counts)
SELECT Year, Season, City, load_date, first_load, rows,
  CAST(floor(epoch(load_date - first_load) / 86400) AS INTEGER) AS days_late
FROM firsts WHERE load_date > first_load"""


def _profile_column(c: str) -> str:
    na = "0" if c in ("ID", "Year") else f"count(*) FILTER (WHERE {c} = 'NA')"
    unparseable = (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({lenient(c)}) IS NULL)" if c in ("Age", "Height", "Weight") else "0"
    )
    not_upper = "count(*) FILTER (WHERE NOC IS NOT NULL AND upper(NOC) <> NOC)" if c == "NOC" else "0"
    return (
        f"SELECT load_date, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST({na} AS BIGINT) AS na_text, "
        f"CAST({unparseable} AS BIGINT) AS unparseable, CAST({not_upper} AS BIGINT) AS not_upper, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM athlete_entries GROUP BY load_date"
    )


ENTRY_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_column(c) for c in ENTRY_COLUMNS)

QUARANTINE_INVALID_ENTRIES_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN (Age IS NOT NULL AND Age <> 'NA' AND ({lenient('Age')}) IS NULL)
             OR (Height IS NOT NULL AND Height <> 'NA' AND ({lenient('Height')}) IS NULL)
             OR (Weight IS NOT NULL AND Weight <> 'NA' AND ({lenient('Weight')}) IS NULL) THEN 'bad_number' END,
      CASE WHEN Sex IS NOT NULL AND upper(Sex) NOT IN ('M', 'F') THEN 'bad_sex' END,
      CASE WHEN Year IS NULL OR Season IS NULL OR City IS NULL THEN 'edition_null' END,
      CASE WHEN Sport IS NULL OR Event IS NULL THEN 'event_null' END,
      CASE WHEN ID IS NULL THEN 'id_null' END], lambda x: x IS NOT NULL) AS reasons
  FROM athlete_entries) WHERE len(reasons) > 0"""

# ------------------------------------------------------------------ audits

AUDIT_PRIMARY_KEY_SQL = """
SELECT 'athlete_versions' AS table_name, athlete_key AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM athlete_versions GROUP BY athlete_key HAVING count(*) > 1 OR athlete_key IS NULL
UNION ALL
SELECT 'event_keys', event_key, CAST(count(*) AS BIGINT) FROM event_keys GROUP BY event_key HAVING count(*) > 1 OR event_key IS NULL
UNION ALL
SELECT 'game_keys', game_key, CAST(count(*) AS BIGINT) FROM game_keys GROUP BY game_key HAVING count(*) > 1 OR game_key IS NULL"""


def _not_null(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {table}"
        for c in cols
    )


AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    [
        _not_null("athlete_versions", ["athlete_key", "ID", "Name", "valid_from", "current_flag", "date_insert"]),
        _not_null("event_keys", ["event_key", "Event", "Sport", "date_insert"]),
        _not_null("game_keys", ["game_key", "Year", "Season", "City", "date_insert"]),
    ]
)


def _lengths(table: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
        f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS too_long, CAST(max(length({c})) AS INTEGER) AS longest FROM {table}"
        for c, n in limits.items()
    )


AUDIT_LENGTHS_SQL = "\nUNION ALL\n".join(
    [
        _lengths("athlete_versions", {"Name": 200, "Sex": 1}),
        _lengths("event_keys", {"Event": 200, "Sport": 100}),
        _lengths("game_keys", {"Season": 20, "City": 100}),
    ]
)

AUDIT_SINGLE_CURRENT_SQL = """
SELECT ID, CAST(count(*) AS BIGINT) AS current_rows, list_sort(list(athlete_key)) AS keys
FROM athlete_versions WHERE current_flag GROUP BY ID HAVING count(*) > 1"""

AUDIT_VERSION_INTERVALS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w > 1 AS has_prev, lag(valid_to) OVER w AS prev_to
  FROM athlete_versions WINDOW w AS (PARTITION BY ID ORDER BY valid_from, athlete_key))
SELECT athlete_key, ID, 'empty' AS problem FROM v WHERE valid_to IS NOT NULL AND valid_to <= valid_from
UNION ALL SELECT athlete_key, ID, 'flag' FROM v WHERE (current_flag AND valid_to IS NOT NULL) OR (NOT current_flag AND valid_to IS NULL)
UNION ALL SELECT athlete_key, ID, 'overlap' FROM v WHERE has_prev AND (prev_to IS NULL OR prev_to > valid_from)
UNION ALL SELECT athlete_key, ID, 'gap' FROM v WHERE has_prev AND prev_to < valid_from"""

CURRENT_ROWS_SQL = "SELECT * FROM athlete_versions WHERE current_flag"

VERSION_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT ID, athlete_key, valid_from, Age, Height, Weight, Team, NOC,
    lag(athlete_key) OVER w AS prev_key, row_number() OVER w AS rn,
    lag(Age) OVER w AS pa, lag(Height) OVER w AS ph, lag(Weight) OVER w AS pw, lag(Team) OVER w AS pt, lag(NOC) OVER w AS pn
  FROM athlete_versions WINDOW w AS (PARTITION BY ID ORDER BY valid_from, athlete_key))
SELECT ID, athlete_key, prev_key, valid_from,
  list_filter([CASE WHEN Age IS DISTINCT FROM pa THEN 'Age' END, CASE WHEN Height IS DISTINCT FROM ph THEN 'Height' END,
               CASE WHEN Weight IS DISTINCT FROM pw THEN 'Weight' END, CASE WHEN Team IS DISTINCT FROM pt THEN 'Team' END,
               CASE WHEN NOC IS DISTINCT FROM pn THEN 'NOC' END], lambda x: x IS NOT NULL) AS changed
FROM v WHERE rn > 1"""

ATHLETE_VERSION_ASOF_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY valid_from DESC, athlete_key DESC) AS rn
  FROM athlete_versions WHERE valid_from <= {AS_OF} AND (valid_to IS NULL OR {AS_OF} < valid_to)) WHERE rn = 1"""

REPAIR_MULTIPLE_CURRENT_SQL = """
WITH keep AS (
  SELECT athlete_key FROM (
    SELECT athlete_key, row_number() OVER (PARTITION BY ID ORDER BY valid_from DESC, athlete_key DESC) AS rn
    FROM athlete_versions WHERE current_flag) WHERE rn = 1)
SELECT * FROM athlete_versions WHERE NOT current_flag OR athlete_key IN (SELECT athlete_key FROM keep)"""

# ------------------------------------------------------------------ type 2 from a snapshot batch

SNAPSHOT_CTE = f"""
snap_rows AS (SELECT DISTINCT ID, Name, Sex, Age, Height, Weight, Team, NOC FROM athlete_snapshots
              WHERE snapshot_ts = {SNAPSHOT_TS}),
snap AS (SELECT * FROM snap_rows WHERE ID IN (SELECT ID FROM snap_rows GROUP BY ID HAVING count(*) = 1)),
cur AS (SELECT * FROM athlete_versions WHERE current_flag),
top AS (SELECT coalesce(max(athlete_key), 0) AS m FROM athlete_versions)"""

_DIFF = ("s.Age IS DISTINCT FROM c.Age OR s.Height IS DISTINCT FROM c.Height OR s.Weight IS DISTINCT FROM c.Weight "
         "OR s.Team IS DISTINCT FROM c.Team OR s.NOC IS DISTINCT FROM c.NOC")

DETECT_CHANGES_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT s.ID, s.Name, s.Sex, s.Age, s.Height, s.Weight, s.Team, s.NOC, c.athlete_key AS old_key
FROM snap s JOIN cur c ON s.ID = c.ID WHERE {_DIFF}"""

CHANGED_CTE = SNAPSHOT_CTE + f""",
changed AS (SELECT DISTINCT s.ID FROM snap s JOIN cur c ON s.ID = c.ID WHERE {_DIFF})"""

CHANGED_KEYS_SQL = f"WITH {CHANGED_CTE} SELECT ID FROM changed"

EXPIRE_VERSIONS_SQL = f"""WITH {CHANGED_CTE}
SELECT * REPLACE ({SNAPSHOT_TS} AS valid_to, false AS current_flag) FROM cur WHERE ID IN (SELECT ID FROM changed)"""

UNCHANGED_ROWS_SQL = f"WITH {CHANGED_CTE} SELECT * FROM cur WHERE ID NOT IN (SELECT ID FROM changed)"

SCD2_NEW_VERSIONS_SQL = f"""WITH {CHANGED_CTE}
SELECT s.*, top.m + row_number() OVER (ORDER BY s.ID) AS athlete_key, {SNAPSHOT_TS} AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to, true AS current_flag, {SNAPSHOT_TS} AS date_insert
FROM snap s, top WHERE s.ID IN (SELECT ID FROM changed)"""

SCD2_INITIAL_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT s.*, row_number() OVER (ORDER BY s.ID) AS athlete_key, {SNAPSHOT_TS} AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to, true AS current_flag, {SNAPSHOT_TS} AS date_insert
FROM snap s"""


def _merge(snapshot_cte: str, ts: str) -> str:
    return f"""WITH {snapshot_cte},
status AS (SELECT s.ID, count(c.ID) AS n_cur, coalesce(bool_or(c.ID IS NOT NULL AND ({_DIFF})), false) AS changed
           FROM snap s LEFT JOIN cur c ON s.ID = c.ID GROUP BY s.ID),
to_close AS (SELECT ID FROM status WHERE n_cur > 0 AND changed),
to_open AS (SELECT ID FROM status WHERE n_cur = 0 OR changed)
SELECT * REPLACE (
    CASE WHEN current_flag AND ID IN (SELECT ID FROM to_close) THEN {ts} ELSE valid_to END AS valid_to,
    CASE WHEN current_flag AND ID IN (SELECT ID FROM to_close) THEN false ELSE current_flag END AS current_flag)
FROM athlete_versions
UNION ALL
SELECT s.ID, s.Name, s.Sex, s.Age, s.Height, s.Weight, s.Team, s.NOC,
  top.m + row_number() OVER (ORDER BY s.ID) AS athlete_key, {ts} AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to, true AS current_flag, {ts} AS date_insert
FROM snap s, top WHERE s.ID IN (SELECT ID FROM to_open)"""


SCD2_MERGE_SQL = _merge(SNAPSHOT_CTE, SNAPSHOT_TS)

SCD2_MERGE_SUMMARY_SQL = f"""WITH {SNAPSHOT_CTE},
batch AS (SELECT ID, count(*) > 1 AS rejected FROM snap_rows GROUP BY ID),
status AS (SELECT s.ID, count(c.ID) AS n_cur, coalesce(bool_or(c.ID IS NOT NULL AND ({_DIFF})), false) AS changed
           FROM snap s LEFT JOIN cur c ON s.ID = c.ID GROUP BY s.ID),
cur_ids AS (SELECT ID, count(*) AS n FROM cur GROUP BY ID)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM batch) AS snapshot_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM batch WHERE rejected) AS rejected_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM status WHERE n_cur > 0 AND NOT changed) AS unchanged_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM status WHERE n_cur > 0 AND changed) AS changed_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM status WHERE n_cur = 0) AS new_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM cur_ids WHERE ID NOT IN (SELECT ID FROM batch)) AS absent_ids,
  (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM cur_ids WHERE ID IN (SELECT ID FROM status WHERE n_cur > 0 AND changed)) AS closed_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM status WHERE n_cur = 0 OR changed) AS opened_rows"""

CONTINUE_KEYS_SQL = f"""
WITH fresh AS (SELECT DISTINCT ID FROM athlete_snapshots WHERE snapshot_ts = {SNAPSHOT_TS}
               AND ID NOT IN (SELECT ID FROM athlete_versions)),
top AS (SELECT coalesce(max(athlete_key), 0) AS m FROM athlete_versions)
SELECT ID, top.m + row_number() OVER (ORDER BY ID) AS athlete_key FROM fresh, top"""

# ------------------------------------------------------------------ types 0 and 1, keys

ASSIGN_KEYS_SQL = f"""WITH {CLEAN_CTE}
SELECT *, row_number() OVER (ORDER BY ID NULLS FIRST, Name NULLS FIRST, Sex NULLS FIRST, Age NULLS FIRST,
  Height NULLS FIRST, Weight NULLS FIRST, Team NULLS FIRST, NOC NULLS FIRST) AS profile_key
FROM (SELECT DISTINCT ID, Name, Sex, Age, Height, Weight, Team, NOC FROM clean)"""

_GAME_ORDER = "Year NULLS FIRST, Season NULLS FIRST, City NULLS FIRST"
_EVENT_ORDER = "Event NULLS FIRST, Sport NULLS FIRST"

NEW_MEMBERS_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT Year, Season, City FROM clean g
WHERE NOT EXISTS (SELECT 1 FROM game_keys k WHERE k.Year IS NOT DISTINCT FROM g.Year
  AND k.Season IS NOT DISTINCT FROM g.Season AND k.City IS NOT DISTINCT FROM g.City)"""


def _append_games(members: str, ts: str) -> str:
    return f"""
SELECT game_key, Year, Season, City, date_insert FROM game_keys
UNION ALL
SELECT (SELECT coalesce(max(game_key), 0) FROM game_keys) + row_number() OVER (ORDER BY {_GAME_ORDER}),
  Year, Season, City, {ts}
FROM (SELECT DISTINCT Year, Season, City FROM {members}) g
WHERE NOT EXISTS (SELECT 1 FROM game_keys k WHERE k.Year IS NOT DISTINCT FROM g.Year
  AND k.Season IS NOT DISTINCT FROM g.Season AND k.City IS NOT DISTINCT FROM g.City)"""


SCD0_INITIAL_SQL = f"""WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY {_GAME_ORDER}) AS game_key, Year, Season, City, {LOAD_TS} AS date_insert
FROM (SELECT DISTINCT Year, Season, City FROM clean)"""

SCD0_APPEND_SQL = _append_games("athlete_entries", LOAD_TS)

LOAD_GAME_DIMENSION_SQL = f"WITH {CLEAN_CTE}" + _append_games("clean", LOAD_TS)

SCD1_REFRESH_SQL = f"""
SELECT row_number() OVER (ORDER BY {_EVENT_ORDER}) AS event_key, Event, Sport, {LOAD_TS} AS date_insert
FROM (SELECT DISTINCT Event, Sport FROM athlete_entries)"""

LOAD_EVENT_DIMENSION_SQL = f"""WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY {_EVENT_ORDER}) AS event_key, Event, Sport, {LOAD_TS} AS date_insert
FROM (SELECT DISTINCT Event, Sport FROM clean)"""

LATEST_SNAPSHOT_CTE = LATEST_CTE + """,
snap AS (SELECT * FROM latest),
cur AS (SELECT * FROM athlete_versions WHERE current_flag),
top AS (SELECT coalesce(max(athlete_key), 0) AS m FROM athlete_versions)"""

LOAD_ATHLETE_DIMENSION_SQL = _merge(LATEST_SNAPSHOT_CTE, LOAD_TS)

# ------------------------------------------------------------------ fact

_CURRENT_KEY = """(SELECT ID, athlete_key FROM (
    SELECT ID, athlete_key, row_number() OVER (PARTITION BY ID ORDER BY valid_from DESC, athlete_key DESC) AS rn
    FROM {dim} WHERE current_flag) WHERE rn = 1)"""

LOOKUP_SINGLE_KEY_SQL = f"""WITH {CLEAN_CTE}
SELECT c.*, a.athlete_key FROM clean c LEFT JOIN {_CURRENT_KEY.format(dim='athlete_versions')} a ON c.ID = a.ID"""

LOOKUP_COMPOSITE_KEY_SQL = f"""WITH {CLEAN_CTE}
SELECT c.*, e.event_key, g.game_key FROM clean c
LEFT JOIN event_keys e ON c.Event = e.Event AND c.Sport = e.Sport
LEFT JOIN game_keys g ON c.Year = g.Year AND c.Season = g.Season AND c.City = g.City"""


def _fact(dim_athlete: str, dim_event: str, dim_game: str, extra: str = "") -> str:
    return f"""
SELECT a.athlete_key, e.event_key, g.game_key, c.Medal, CAST({_MEDAL.replace('Medal', 'c.Medal')} AS INTEGER) AS medal_count,
  {LOAD_TS} AS date_insert{extra}
FROM clean c
LEFT JOIN {_CURRENT_KEY.format(dim=dim_athlete)} a ON c.ID = a.ID
LEFT JOIN {dim_event} e ON c.Event = e.Event AND c.Sport = e.Sport
LEFT JOIN {dim_game} g ON c.Year = g.Year AND c.Season = g.Season AND c.City = g.City"""


BUILD_FACT_SQL = f"WITH {CLEAN_CTE}" + _fact("athlete_versions", "event_keys", "game_keys")

EXPORT_FACT_BY_YEAR_SQL = f"WITH {CLEAN_CTE}" + _fact("athlete_versions", "event_keys", "game_keys", ", c.Year")

FACT_ORPHAN_REPORT_SQL = f"""WITH {CLEAN_CTE},
keyed AS (
  SELECT c.*, a.athlete_key, e.event_key, g.game_key FROM clean c
  LEFT JOIN {_CURRENT_KEY.format(dim='athlete_versions')} a ON c.ID = a.ID
  LEFT JOIN event_keys e ON c.Event = e.Event AND c.Sport = e.Sport
  LEFT JOIN game_keys g ON c.Year = g.Year AND c.Season = g.Season AND c.City = g.City)
SELECT 'athlete_key' AS key_name, CAST(ID AS VARCHAR) AS natural_key, CAST(count(*) AS BIGINT) AS rows
FROM keyed WHERE athlete_key IS NULL GROUP BY ID
UNION ALL
SELECT 'event_key', coalesce(Event, '') || ' | ' || coalesce(Sport, ''), CAST(count(*) AS BIGINT)
FROM keyed WHERE event_key IS NULL GROUP BY 2
UNION ALL
SELECT 'game_key', coalesce(CAST(Year AS VARCHAR), '') || ' | ' || coalesce(Season, '') || ' | ' || coalesce(City, ''),
  CAST(count(*) AS BIGINT)
FROM keyed WHERE game_key IS NULL GROUP BY 2"""

AUDIT_FACT_COMPLETENESS_SQL = f"""WITH {CLEAN_CTE},
fact AS ({_fact("athlete_versions", "event_keys", "game_keys")})
SELECT e.entries, f.fact_rows, e.entry_medals, f.fact_medals,
  e.entries = f.fact_rows AND e.entry_medals = f.fact_medals AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS entries, CAST(sum({_MEDAL}) AS BIGINT) AS entry_medals FROM clean) e,
     (SELECT CAST(count(*) AS BIGINT) AS fact_rows, CAST(coalesce(sum(medal_count), 0) AS BIGINT) AS fact_medals FROM fact) f"""

CREATE_FACT_SQL = (
    f"WITH {CLEAN_CTE},\ndim_athlete AS ({LOAD_ATHLETE_DIMENSION_SQL}),\ndim_event AS ({LOAD_EVENT_DIMENSION_SQL}),"
    f"\ndim_game AS ({LOAD_GAME_DIMENSION_SQL})" + _fact("dim_athlete", "dim_event", "dim_game")
)

ATHLETE_VERSIONS_BY_LOAD_SQL = """
WITH e AS (
  SELECT valid_from AS load_ts, ID, 1 AS opened, 0 AS closed FROM athlete_versions WHERE valid_from IS NOT NULL
  UNION ALL
  SELECT valid_to, ID, 0, 1 FROM athlete_versions WHERE valid_to IS NOT NULL)
SELECT load_ts, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed,
  CAST(count(DISTINCT ID) AS BIGINT) AS athletes
FROM e GROUP BY load_ts"""

EVENT_KEY_DRIFT_SQL = f"""WITH {CLEAN_CTE},
rebuilt AS (SELECT row_number() OVER (ORDER BY {_EVENT_ORDER}) AS event_key, Event, Sport
            FROM (SELECT DISTINCT Event, Sport FROM clean)),
both_ AS (
  SELECT coalesce(n.Event, o.Event) AS Event, coalesce(n.Sport, o.Sport) AS Sport,
         o.event_key AS old_key, n.event_key AS new_key
  FROM event_keys o FULL OUTER JOIN rebuilt n
    ON o.Event IS NOT DISTINCT FROM n.Event AND o.Sport IS NOT DISTINCT FROM n.Sport),
drift AS (
  SELECT *, CASE WHEN old_key IS NULL THEN 'new' WHEN new_key IS NULL THEN 'gone'
                 WHEN old_key <> new_key THEN 'moved' END AS change
  FROM both_),
usage AS (SELECT Event, Sport, count(*) AS n FROM clean GROUP BY Event, Sport)
SELECT d.Event, d.Sport, d.old_key, CAST(d.new_key AS BIGINT) AS new_key, d.change,
  CAST(coalesce(u.n, 0) AS BIGINT) AS entries
FROM drift d LEFT JOIN usage u ON d.Event IS NOT DISTINCT FROM u.Event AND d.Sport IS NOT DISTINCT FROM u.Sport
WHERE d.change IS NOT NULL"""

ALLTIME_MEDAL_STANDINGS_SQL = f"""
WITH {CLEAN_CTE},
dated AS (SELECT * FROM clean WHERE Year IS NOT NULL AND Season IS NOT NULL),
editions AS (SELECT DISTINCT Year, Season FROM dated),
medals AS (SELECT DISTINCT Year, Season, City, Sport, Event, Team, NOC, Medal FROM dated
  WHERE Medal IN ('Gold', 'Silver', 'Bronze')),
totals AS (
  SELECT e.Year, e.Season, m.NOC, count(*) FILTER (m.Medal = 'Gold') AS gold,
    count(*) FILTER (m.Medal = 'Silver') AS silver, count(*) FILTER (m.Medal = 'Bronze') AS bronze
  FROM editions e JOIN medals m ON (m.Year, m.Season) <= (e.Year, e.Season)
  GROUP BY e.Year, e.Season, m.NOC)
SELECT *, CAST(rank() OVER (PARTITION BY Year, Season ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM totals"""

ATHLETE_RETURN_COHORTS_SQL = f"""
WITH {CLEAN_CTE},
part AS (SELECT DISTINCT ID, Season, Year FROM clean WHERE Year IS NOT NULL AND Season IS NOT NULL),
debuts AS (SELECT ID, Season, min(Year) AS debut_year FROM part GROUP BY ID, Season),
sizes AS (SELECT Season, debut_year, count(*) AS debutants FROM debuts GROUP BY Season, debut_year)
SELECT Season, debut_year, Year, count(*) AS athletes, any_value(debutants) AS debutants,
  count(*) / any_value(debutants) AS share
FROM part JOIN debuts USING (ID, Season) JOIN sizes USING (Season, debut_year)
GROUP BY Season, debut_year, Year"""

_DETAILS = ["Name", "Sex", "Age", "Height", "Weight", "Team", "NOC", "Medal"]
_VARYING = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END" for c in _DETAILS
)

ENTRY_GRAIN_CONFLICTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT ID, Year, Season, City, Sport, Event, count(*) AS entries, CAST(sum({_MEDAL}) AS BIGINT) AS medals,
  list_filter([{_VARYING}], lambda x: x IS NOT NULL) AS differs
FROM clean GROUP BY ID, Year, Season, City, Sport, Event HAVING count(*) > 1"""

_UNMATCHED = ", ".join(
    f"CASE WHEN NOT EXISTS (SELECT 1 FROM master m WHERE m.ID = l.ID AND m.{c} IS NOT DISTINCT FROM l.{c}) THEN '{c}' END"
    for c in ["Name", "Sex", "Team", "NOC"]
)

RECONCILE_ATHLETE_SOURCES_SQL = f"""
WITH {LATEST_CTE},
master AS (SELECT * FROM athlete_snapshots s
  WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM athlete_snapshots t WHERE t.ID = s.ID)),
usage AS (SELECT ID, count(*) AS entries FROM clean GROUP BY ID),
compared AS (SELECT l.ID, list_filter([{_UNMATCHED}], lambda x: x IS NOT NULL) AS differs FROM latest l)
SELECT ID, 'differs' AS status, differs, entries FROM compared JOIN usage USING (ID)
WHERE len(differs) > 0 AND ID IN (SELECT ID FROM master)
UNION ALL
SELECT ID, 'results_only', [], entries FROM usage WHERE ID NOT IN (SELECT ID FROM master)
UNION ALL
SELECT DISTINCT ID, 'master_only', [], 0 FROM master WHERE ID NOT IN (SELECT ID FROM usage)"""

EVENT_PROGRAMME_HISTORY_SQL = """WITH held AS (
  SELECT DISTINCT Sport, Event, Season, Year FROM athlete_entries
  WHERE ID IS NOT NULL AND Sport IS NOT NULL AND Event IS NOT NULL AND Season IS NOT NULL AND Year IS NOT NULL),
editions AS (
  SELECT Season, Year, row_number() OVER (PARTITION BY Season ORDER BY Year) AS n
  FROM (SELECT DISTINCT Season, Year FROM held)),
numbered AS (
  SELECT h.*, n, n - row_number() OVER (PARTITION BY Sport, Event, h.Season ORDER BY n) AS run
  FROM held h JOIN editions e ON h.Season = e.Season AND h.Year = e.Year),
runs AS (
  SELECT Sport, Event, Season, min(Year) AS first_year, max(Year) AS last_year, count(*) AS editions,
    min(n) AS n_from, max(n) AS n_to FROM numbered GROUP BY Sport, Event, Season, run)
SELECT Sport, Event, Season, first_year, last_year, editions,
  n_from - lag(n_to) OVER (PARTITION BY Sport, Event, Season ORDER BY n_from) - 1 AS missed,
  (SELECT count(DISTINCT ID) FROM athlete_entries a WHERE a.Sport = r.Sport AND a.Event = r.Event
     AND a.Season = r.Season AND a.Year BETWEEN first_year AND last_year) AS athletes
FROM runs r"""

QUERIES = {
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "drop_null_keys": DROP_NULL_KEYS_SQL,
    "upper_codes": UPPER_CODES_SQL,
    "fill_constants": FILL_CONSTANTS_SQL,
    "lenient_int": LENIENT_INT_SQL,
    "column_means": COLUMN_MEANS_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "impute_fixed_means": CLEAN_ENTRIES_SQL,
    "clean_entries": CLEAN_ENTRIES_SQL,
    "transform_silver": CLEAN_ENTRIES_SQL,
    "extract_athletes": EXTRACT_ATHLETES_SQL,
    "extract_events": EXTRACT_EVENTS_SQL,
    "extract_games": EXTRACT_GAMES_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "presence_flag": PRESENCE_FLAG_SQL,
    "medal_tally": MEDAL_TALLY_SQL,
    "medal_tally_star": MEDAL_TALLY_STAR_SQL,
    "medal_tally_by_sport_edition": MEDAL_TALLY_BY_SPORT_EDITION_SQL,
    "noc_medal_table": NOC_MEDAL_TABLE_SQL,
    "top_medalists": TOP_MEDALISTS_SQL,
    "athlete_career_summary": ATHLETE_CAREER_SUMMARY_SQL,
    "ambiguous_event_names": AMBIGUOUS_EVENT_NAMES_SQL,
    "ambiguous_editions": AMBIGUOUS_EDITIONS_SQL,
    "athlete_profile_conflicts": ATHLETE_PROFILE_CONFLICTS_SQL,
    "late_delivery_report": LATE_DELIVERY_REPORT_SQL,
    "entry_quality_profile": ENTRY_QUALITY_PROFILE_SQL,
    "quarantine_invalid_entries": QUARANTINE_INVALID_ENTRIES_SQL,
    "audit_primary_key": AUDIT_PRIMARY_KEY_SQL,
    "audit_not_null": AUDIT_NOT_NULL_SQL,
    "audit_lengths": AUDIT_LENGTHS_SQL,
    "audit_single_current": AUDIT_SINGLE_CURRENT_SQL,
    "audit_version_intervals": AUDIT_VERSION_INTERVALS_SQL,
    "current_rows": CURRENT_ROWS_SQL,
    "version_change_log": VERSION_CHANGE_LOG_SQL,
    "athlete_version_asof": ATHLETE_VERSION_ASOF_SQL,
    "repair_multiple_current": REPAIR_MULTIPLE_CURRENT_SQL,
    "detect_changes": DETECT_CHANGES_SQL,
    "changed_keys": CHANGED_KEYS_SQL,
    "expire_versions": EXPIRE_VERSIONS_SQL,
    "unchanged_rows": UNCHANGED_ROWS_SQL,
    "scd2_new_versions": SCD2_NEW_VERSIONS_SQL,
    "scd2_initial": SCD2_INITIAL_SQL,
    "scd2_merge": SCD2_MERGE_SQL,
    "scd2_merge_in_buckets": SCD2_MERGE_SQL,
    "tally_change_reasons": TALLY_CHANGE_REASONS_SQL,
    "scd2_merge_summary": SCD2_MERGE_SUMMARY_SQL,
    "continue_keys": CONTINUE_KEYS_SQL,
    "assign_keys": ASSIGN_KEYS_SQL,
    "new_members": NEW_MEMBERS_SQL,
    "scd0_initial": SCD0_INITIAL_SQL,
    "scd0_append": SCD0_APPEND_SQL,
    "scd1_refresh": SCD1_REFRESH_SQL,
    "load_event_dimension": LOAD_EVENT_DIMENSION_SQL,
    "load_game_dimension": LOAD_GAME_DIMENSION_SQL,
    "load_athlete_dimension": LOAD_ATHLETE_DIMENSION_SQL,
    "lookup_single_key": LOOKUP_SINGLE_KEY_SQL,
    "lookup_composite_key": LOOKUP_COMPOSITE_KEY_SQL,
    "build_fact": BUILD_FACT_SQL,
    "export_fact_by_year": EXPORT_FACT_BY_YEAR_SQL,
    "fact_orphan_report": FACT_ORPHAN_REPORT_SQL,
    "audit_fact_completeness": AUDIT_FACT_COMPLETENESS_SQL,
    "create_fact": CREATE_FACT_SQL,
    "athlete_versions_by_load": ATHLETE_VERSIONS_BY_LOAD_SQL,
    "event_key_drift": EVENT_KEY_DRIFT_SQL,
    "alltime_medal_standings": ALLTIME_MEDAL_STANDINGS_SQL,
    "athlete_return_cohorts": ATHLETE_RETURN_COHORTS_SQL,
    "entry_grain_conflicts": ENTRY_GRAIN_CONFLICTS_SQL,
    "reconcile_athlete_sources": RECONCILE_ATHLETE_SOURCES_SQL,
    "event_programme_history": EVENT_PROGRAMME_HISTORY_SQL,
}
