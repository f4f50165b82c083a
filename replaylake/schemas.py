"""Schema definitions for the inputs and the nine warehouse tables that a load maintains."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 255

Fields = list[StructField]


def _fields(data_type: DataType, names: str, prefix: str = "") -> Fields:
    return [StructField(prefix + name, data_type) for name in names.split()]


_string = partial(_fields, StringType())
_int = partial(_fields, IntegerType())
_long = partial(_fields, LongType())
_double = partial(_fields, DoubleType())
_boolean = partial(_fields, BooleanType())
_timestamp = partial(_fields, TimestampNTZType())


def _player_fields(role: str) -> Fields:
    return _string("steam_id name team side", f"{role}_")


def _position_fields(role: str) -> Fields:
    return _double("x y z", f"{role}_")


def _player_view_fields(role: str) -> Fields:
    return (
        _player_fields(role)
        + _position_fields(role)
        + _double("view_x view_y", f"{role}_")
    )


def _economy_fields(side: str) -> Fields:
    return _int(
        "freeze_time_end_eq_val round_start_eq_val round_spend_money", f"{side}_"
    )


def _team_state_fields(side: str) -> Fields:
    return _string("team_name", f"{side}_") + _int(
        "eq_val alive_players utility", f"{side}_"
    )


_SOURCE_FIELDS = _string("file_path") + _long("row_num")
_LINEAGE_FIELDS = _string("ds match_id")
_TIME_FIELDS = _int("tick") + _double("seconds") + _string("clock_time")
_ROUND_AND_MAP_FIELDS = _int("round_num") + _string("map_name")
_WEAPON_FIELDS = _string("weapon weapon_class")


@dataclass(frozen=True, eq=False)
class EventTable:
    """Table definition for one event type: its input schema, stored schema and unique key.

    ``derived`` columns are computed during the load and replace parsed columns of the same name.
    ``stray`` columns appear in the input but are never stored. Distinct events often share the
    same ``key``; ``key_extension`` holds the columns that distinguish simultaneous events. Only
    boolean and ``required`` columns must be non-null.
    """

    name: str
    parsed: Fields
    key: tuple[str, ...] = ("match_id", "tick", "map_name")
    key_extension: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    derived: Fields = field(default_factory=list)
    stray: Fields = field(default_factory=list)

    @property
    def wide_key(self) -> tuple[str, ...]:
        """The extended key, which preserves simultaneous events during deduplication."""
        return self.key + self.key_extension

    @property
    def tick_column(self) -> str:
        """The name of the event time column."""
        return self.key[1]

    @property
    def input_name(self) -> str:
        """The name of the input table that holds the parser output."""
        return f"raw_{self.name}"

    @property
    def input_schema(self) -> StructType:
        """The schema of the raw parser output."""
        return StructType(_SOURCE_FIELDS + self.parsed + self.stray)

    @property
    def optional(self) -> Fields:
        """The derived columns that a parser may also provide; a load preserves provided values."""
        return [
            column
            for column in self.derived
            if column.name not in self.input_schema.names
        ]

    @property
    def recorded(self) -> Fields:
        """All columns that a recording may contain."""
        return self.parsed + self.stray + self.optional

    @property
    def decoded_schema(self) -> StructType:
        """The input schema plus the optional columns."""
        return StructType(_SOURCE_FIELDS + self.recorded)

    @property
    def stored_schema(self) -> StructType:
        """The schema of the warehouse table."""
        fields_by_name = {
            column.name: column
            for column in _LINEAGE_FIELDS + self.parsed + self.derived
        }
        return StructType(list(fields_by_name.values()))


BOMB_EVENTS = EventTable(
    "bomb_events",
    _TIME_FIELDS
    + _string("steam_id name team", "player_")
    + _position_fields("player")
    + _string("bomb_action bomb_site")
    + _ROUND_AND_MAP_FIELDS,
    key_extension=("bomb_action",),
)

DAMAGES = EventTable(
    "damages",
    _TIME_FIELDS
    + _player_view_fields("attacker")
    + _double("attacker_strafe")
    + _player_view_fields("victim")
    + _WEAPON_FIELDS
    + _int("hp_damage hp_damage_taken armor_damage armor_damage_taken")
    + _string("hit_group")
    + _boolean("is_friendly_fire")
    + _double("distance zoom_level")
    + _ROUND_AND_MAP_FIELDS,
    key_extension=("victim_steam_id",),
    derived=_int("zoom_level"),
)

FLASHES = EventTable(
    "flashes",
    _TIME_FIELDS
    + _player_view_fields("attacker")
    + _player_view_fields("player")
    + _double("flash_duration")
    + _ROUND_AND_MAP_FIELDS,
    key_extension=("player_steam_id",),
    stray=_string("parser_match_id"),
)

GRENADES = EventTable(
    "grenades",
    _int("throw_tick destroy_tick")
    + _double("throw_seconds")
    + _string("throw_clock_time")
    + _double("destroy_seconds")
    + _string("destroy_clock_time")
    + _player_fields("thrower")
    + _position_fields("thrower")
    + _string("grenade_type")
    + _position_fields("grenade")
    + _string("entity_id")
    + _ROUND_AND_MAP_FIELDS,
    key=("match_id", "throw_tick", "map_name"),
    key_extension=("thrower_steam_id",),
)

KILLS = EventTable(
    "kills",
    _TIME_FIELDS
    + _player_view_fields("attacker")
    + _player_view_fields("victim")
    + _player_fields("assister")
    + _boolean("is_suicide is_teamkill is_wallbang")
    + _int("penetrated_objects")
    + _boolean("is_first_kill is_headshot victim_blinded attacker_blinded")
    + _player_fields("flash_thrower")
    + _boolean("no_scope thru_smoke")
    + _double("distance")
    + _WEAPON_FIELDS
    + _ROUND_AND_MAP_FIELDS,
    key_extension=("victim_steam_id",),
    derived=_boolean("is_trade") + _player_fields("player_traded"),
)

PLAYER_FRAMES = EventTable(
    "player_frames",
    _int("round_num tick")
    + _double("seconds")
    + _string("side team_name steam_id name team")
    + _double("x y z")
    + _position_fields("eye")
    + _position_fields("velocity")
    + _double("view_x view_y")
    + _int("hp armor")
    + _string("active_weapon")
    + _int("flash_grenades smoke_grenades he_grenades fire_grenades total_utility")
    + _string("last_place_name")
    + _boolean(
        "alive bot blinded airborne ducking ducking_in_progress un_ducking_in_progress defusing"
        " planting reloading in_bomb_zone in_buy_zone standing scoped walking unknown",
        "is_",
    )
    + _string("spotters")
    + _int("equipment_value equipment_value_freezetime_end equipment_value_round_start")
    + _int("cash cash_spend_this_round cash_spend_total")
    + _boolean("has_helmet has_defuse has_bomb")
    + _int("ping zoom_level")
    + _string("map_name"),
    key_extension=("steam_id",),
)

ROUNDS = EventTable(
    "rounds",
    _ROUND_AND_MAP_FIELDS
    + _int("start_tick freeze_time_end_tick end_tick end_official_tick")
    + _int("t_score ct_score end_t_score end_ct_score")
    + _string("t_team ct_team winning_side winning_team losing_team round_end_reason")
    + _economy_fields("ct")
    + _economy_fields("t"),
    key=("match_id", "start_tick"),
    key_extension=("map_name",),
    derived=_string("ct_buy_type t_buy_type"),
)

WEAPON_FIRES = EventTable(
    "weapon_fires",
    _TIME_FIELDS
    + _player_view_fields("player")
    + _double("player_strafe")
    + _WEAPON_FIELDS
    + _int("ammo_in_magazine ammo_in_reserve zoom_level")
    + _ROUND_AND_MAP_FIELDS,
    key=("match_id", "tick", "player_steam_id", "map_name"),
)

# Team state for each side per captured tick. Derived by a job; not part of the parser output.
TEAM_FRAMES = EventTable(
    "frames",
    parsed=[],
    key=("match_id", "tick", "round_num"),
    derived=_int("round_num tick")
    + _double("seconds")
    + _team_state_fields("ct")
    + _team_state_fields("t"),
)

EVENT_TABLES = (
    BOMB_EVENTS,
    DAMAGES,
    FLASHES,
    GRENADES,
    KILLS,
    PLAYER_FRAMES,
    ROUNDS,
    WEAPON_FIRES,
)
DECLARED_TABLES = (*EVENT_TABLES, TEAM_FRAMES)

INPUT_SCHEMAS = {
    "web_responses": StructType(
        _long("fetch_id")
        + _string("site")
        + _fields(DateType(), "ds")
        + _string("url")
        + _int("status")
        + _timestamp("fetched_at")
        + _string("html")
        + _fields(BinaryType(), "archive_bytes")
    ),
    "pages": StructType(_long("page_id") + _string("url html")),
    "landed_files": StructType(
        _string("file_path") + _long("size_bytes") + _timestamp("modified_at")
    ),
    "task_attempts": StructType(
        _long("attempt_id")
        + _string("dag_id site task_id")
        + _timestamp("execution_date")
        + _int("try_number")
        + _string("task_state")
        + _timestamp("started_at ended_at")
        + _string("log_url")
    ),
    "recording_archives": StructType(
        _long("download_id")
        + _fields(DateType(), "ds")
        + _string("archive_name")
        + _fields(BinaryType(), "archive_bytes")
    ),
    "parser_records": StructType(_SOURCE_FIELDS + _string("json_text")),
    **{table.input_name: table.input_schema for table in EVENT_TABLES},
}
