"""The athlete-results data model, in one place.

Operators never name these columns themselves; they take column lists and specs as
arguments.  The stage jobs and reports pass the values defined here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of a delivered result line, in file order, without the delivery stamp.
ENTRY_COLUMNS = [
    "ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC",
    "Year", "Season", "City", "Sport", "Event", "Medal",
]

# Delivery stamp carried by raw entries.
LOAD_DATE = "load_date"

# Name of the delivered file that a Bronze row came from.
SOURCE_FILE = "source_file"

# Text columns that become integers during cleansing.
BODY_COLUMNS = ["Age", "Height", "Weight"]

# An athlete profile: the attributes of the athlete dimension.
PROFILE_COLUMNS = ["ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC"]

# Attributes whose change opens a new type 2 version (Name and Sex are not tracked).
TRACKED_COLUMNS = ["Age", "Height", "Weight", "Team", "NOC"]

EVENT_COLUMNS = ["Event", "Sport"]
GAME_COLUMNS = ["Year", "Season", "City"]

# Medal text meaning "no medal".
NO_MEDAL = "NA"

# Raw Bronze types: ID and Year are integers, everything else stays text.
BRONZE_SCHEMA = (
    "ID bigint, Name string, Sex string, Age string, Height string, Weight string, "
    "Team string, NOC string, Year int, Season string, City string, Sport string, "
    "Event string, Medal string"
)

# Latest-profile order: an athlete's snapshot is the entry greatest in this order.
LATEST_PROFILE_ORDER = [
    "Year", "Season", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC",
]

# Validity and audit columns of the type 2 dimension.
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
CURRENT_FLAG = "current_flag"
DATE_INSERT = "date_insert"

ATHLETE_KEY = "athlete_key"
EVENT_KEY = "event_key"
GAME_KEY = "game_key"

DIM_ATHLETE_COLUMNS = PROFILE_COLUMNS + [ATHLETE_KEY, VALID_FROM, VALID_TO, CURRENT_FLAG, DATE_INSERT]
DIM_EVENT_COLUMNS = [EVENT_KEY, "Event", "Sport", DATE_INSERT]
DIM_GAME_COLUMNS = [GAME_KEY, "Year", "Season", "City", DATE_INSERT]
FACT_COLUMNS = [ATHLETE_KEY, EVENT_KEY, GAME_KEY, "Medal", "medal_count", DATE_INSERT]

# Declared column lengths of the dimension tables, in characters.
DECLARED_LENGTHS = {
    "dim_athlete": {"Name": 200, "Sex": 1},
    "dim_event": {"Event": 200, "Sport": 100},
    "dim_game": {"Season": 20, "City": 100},
}

# Declared required columns of the dimension tables.
DECLARED_NOT_NULL = {
    "dim_athlete": ["athlete_key", "ID", "Name", "valid_from", "current_flag", "date_insert"],
    "dim_event": ["event_key", "Event", "Sport", "date_insert"],
    "dim_game": ["game_key", "Year", "Season", "City", "date_insert"],
}


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and versioned.

    natural_keys: columns identifying a member.
    attributes: member columns stored in the dimension, natural keys included.
    tracked: attributes whose change opens a new version (type 2 only).
    surrogate_key: name of the generated key column.
    """

    natural_keys: list[str]
    attributes: list[str]
    surrogate_key: str
    tracked: list[str] = field(default_factory=list)


ATHLETE_SPEC = DimensionSpec(["ID"], PROFILE_COLUMNS, ATHLETE_KEY, TRACKED_COLUMNS)
EVENT_SPEC = DimensionSpec(EVENT_COLUMNS, EVENT_COLUMNS, EVENT_KEY)
GAME_SPEC = DimensionSpec(GAME_COLUMNS, GAME_COLUMNS, GAME_KEY)
