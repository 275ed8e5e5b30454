"""Training grid statistics for the seven-level fallback hierarchy, from station-hour-weekday to global.

A *slot* is an (hour, weekday) pair, an hour across all weekdays, or the all-time rollup. A *profile* is a
fixed-length array with one value per slot. Storing one profile per station, one per city and one global
profile lets targets be joined to all seven levels with at most one shuffle.

The dense grid is never materialised: zero-demand rows do not affect sums, and a station's row count in a
slot equals the number of hours in that slot in which its city had rides.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from dockcast.functions.numbers import histogram_median
from dockcast.functions.times import weekly_slot
from dockcast.operators.demand import city_hours, count_stations_per_city
from dockcast.schema import HOUR_START_COLUMN, STATION_KEYS
from dockcast.sources.scratch import MeasuredTable, materialize, materialize_and_measure

# Grouping keys for each level, in fallback order. There is no city-only level.
LEVELS = {
    1: ("city_key", "station_key", "hour", "weekday"),
    2: ("city_key", "station_key", "hour"),
    3: ("city_key", "station_key"),
    4: ("city_key", "hour", "weekday"),
    5: ("city_key", "hour"),
    6: ("hour", "weekday"),
    7: (),
}
STATION_SLOT_KEYS = list(LEVELS[1])

_ANY_HOUR, _ANY_WEEKDAY = 24, 7
_SLOTS_PER_HOUR = _ANY_WEEKDAY + 1
_ALL_TIME_SLOT = _ANY_HOUR * _SLOTS_PER_HOUR + _ANY_WEEKDAY
PROFILE_LENGTH = _ALL_TIME_SLOT + 1
# Columns added by a lookup. level_city is not a fallback level; the tree models use it to encode cities.
_LOOKUP_KEYS = {f"level_{level}": keys for level, keys in LEVELS.items()} | {
    "level_city": ("city_key",)
}


@dataclass(frozen=True)
class LevelLookup:
    """Look up per-level values for rows with station keys, ``hour`` and ``weekday``.

    Both tables have a ``profile`` column; the global profile is the city row with a null key. They are read
    directly from storage with no aggregation, so adaptive query execution can split skewed station keys.
    """

    stations: MeasuredTable
    cities: MeasuredTable

    def all_levels(self, df: DataFrame) -> DataFrame:
        """Add ``level_1`` to ``level_7`` and ``level_city``, null where the row has no matching group."""
        global_profile = (
            self.cities.rows.filter(col("city_key").isNull()).select("profile").scalar()
        )
        df = _unpack_profile(
            df.join(self.stations.for_join(), STATION_KEYS, "left"),
            ["level_1", "level_2", "level_3"],
        )
        df = _unpack_profile(
            df.join(self.cities.for_join(), "city_key", "left"),
            ["level_4", "level_5", "level_city"],
        )
        return _unpack_profile(
            df.withColumn("profile", global_profile), ["level_6", "level_7"]
        )

    def most_specific(
        self, df: DataFrame, output_col: str, also: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add the first non-null level value, its ``baseline_level``, and any extra columns in ``also``."""
        level, value = coalesce_levels()
        new_columns = {"baseline_level": level, output_col: value, **(also or {})}
        return self.all_levels(df).withColumns(new_columns).drop(*_LOOKUP_KEYS)


@dataclass(frozen=True)
class GridTotals:
    """Per-station and per-city ``n_rows`` and ``total_demand`` profiles of the training grid."""

    stations: MeasuredTable
    cities: MeasuredTable

    @classmethod
    def from_demand(cls, demand: DataFrame) -> Self:
        return cls.from_counts(
            demand.withColumns(weekly_slot(col(HOUR_START_COLUMN))), city_hours(demand)
        )

    @classmethod
    def from_counts(cls, station_slots: DataFrame, ride_hours: DataFrame) -> Self:
        """Build the totals from ``demand`` by (station, hour, weekday) and by (city, ride hour)."""
        total_demand = F.sum("demand").alias("total_demand")
        n_hours = col("n_hours")
        city_slots = (
            _explode_rollup_slots(
                ride_hours.withColumns(weekly_slot(col(HOUR_START_COLUMN)))
            )
            .groupBy("city_key", "slot")
            .agg(count("*").alias("n_hours"), F.sum("demand").alias("demand"))
            .join(count_stations_per_city(station_slots), "city_key")
            .groupingSets([["city_key", "slot"], ["slot"]], "city_key", "slot")
            .agg(
                F.sum(n_hours).alias("n_hours"),
                F.sum(n_hours * col("n_stations")).alias("n_rows"),
                total_demand,
            )
        )
        cities = materialize_and_measure(_pack_profiles(city_slots, ["city_key"]))
        rows_per_station = cities.for_join().select("city_key", n_hours.alias("n_rows"))
        return cls(
            materialize_and_measure(
                _build_demand_profiles(station_slots).join(rows_per_station, "city_key")
            ),
            cities,
        )

    def of_city(self, city: str) -> Self:
        """Filter the totals to one city's profiles and the global profile."""
        is_city_or_global = col("city_key").isNull() | (col("city_key") == city)
        tables = (
            table.narrowed(lambda df: df.filter(is_city_or_global))
            for table in (self.stations, self.cities)
        )
        return type(self)(*tables)

    def lookup(self, value_fn: Callable[[Column, Column], Column]) -> LevelLookup:
        """Build a lookup of ``value_fn(n_rows, total_demand)`` per group. Nulls fall back to the next level."""
        profile = zip_with(
            "n_rows",
            "total_demand",
            lambda n_rows, total: value_fn(n_rows, zeroifnull(total)),
        )
        return LevelLookup(
            self.stations.narrowed(
                lambda df: df.select(*STATION_KEYS, profile.alias("profile"))
            ),
            self.cities.narrowed(
                lambda df: df.select("city_key", profile.alias("profile"))
            ),
        )

    def level_table(self) -> DataFrame:
        """Return one row per level and non-empty group. Key columns not used by a row's level are null."""
        hour = floor(col("slot") / _SLOTS_PER_HOUR).cast("int")
        weekday = col("slot") % _SLOTS_PER_HOUR
        total_demand = zeroifnull(col("total_demand")[col("slot")])
        return (
            self.stations.rows.unionByName(self.cities.rows, allowMissingColumns=True)
            .select(
                *STATION_KEYS,
                "total_demand",
                posexplode("n_rows").alias("slot", "n_rows"),
            )
            .withColumns(
                {
                    "hour": nullif(hour, lit(_ANY_HOUR)),
                    "weekday": nullif(weekday, lit(_ANY_WEEKDAY)),
                }
            )
            .select(
                _infer_level_from_keys(),
                *STATION_SLOT_KEYS,
                "n_rows",
                (total_demand / col("n_rows")).alias("mean_demand"),
            )
            .dropna(subset=["baseline_level", "n_rows"])
        )


def build_median_lookup(demand: DataFrame) -> LevelLookup:
    """Build a lookup of the exact median demand per group, including zero-demand rows.

    Each group is aggregated into a histogram and accumulated in descending order of demand. The zero bin
    comes last and only needs a sufficiently large count, so it holds the group's total row count.
    """
    nonzero_bins = (
        demand.withColumns(weekly_slot(col(HOUR_START_COLUMN)))
        .groupingSets(
            [[*keys, "demand"] for keys in LEVELS.values()],
            *STATION_SLOT_KEYS,
            "demand",
        )
        .agg(count("*").alias("n_rows"))
    )
    zero_bins = (
        GridTotals.from_demand(demand)
        .level_table()
        .select(*STATION_SLOT_KEYS, lit(0).alias("demand"), "n_rows")
    )
    cumulative_window = Window.partitionBy(*STATION_KEYS, "slot").orderBy(
        desc("demand")
    )
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    medians = (
        nonzero_bins.unionByName(zero_bins)
        .withColumn(
            "slot",
            _slot_index(
                coalesce("hour", lit(_ANY_HOUR)), coalesce("weekday", lit(_ANY_WEEKDAY))
            ),
        )
        .repartition(*STATION_KEYS)
        .withColumns(
            {
                "n_so_far": F.sum("n_rows").over(cumulative_window),
                "n_all": F.max("n_rows").over(group_window),
            }
        )
        .groupBy(*STATION_KEYS, "slot")
        .agg(histogram_median("demand", "n_so_far", "n_all").alias("profile"))
    )
    profiles = materialize(_pack_profiles(medians, STATION_KEYS))
    is_station = col("station_key").isNotNull()
    return LevelLookup(
        materialize_and_measure(profiles.filter(is_station)),
        materialize_and_measure(profiles.filter(~is_station).drop("station_key")),
    )


def coalesce_levels(first_level: int = 1) -> tuple[Column, Column]:
    """Return the level number and value of the first non-null ``all_levels`` column, starting at ``first_level``."""
    values = {level: col(f"level_{level}") for level in LEVELS if level >= first_level}
    matched_level = coalesce(
        *(when(value.isNotNull(), level) for level, value in values.items())
    )
    return matched_level, coalesce(*values.values())


def get_profile_index(timestamp: Column) -> Column:
    """Return the profile array index for the timestamp's hour and weekday."""
    return _slot_index(**weekly_slot(timestamp))


def _slot_index(hour: Column | int, weekday: Column | int) -> Column:
    return lit(hour * _SLOTS_PER_HOUR + weekday)


def _explode_rollup_slots(df: DataFrame) -> DataFrame:
    hour = col("hour")
    slots = array(
        _slot_index(hour, col("weekday")),
        _slot_index(hour, _ANY_WEEKDAY),
        lit(_ALL_TIME_SLOT),
    )
    return df.withColumn("slot", explode(slots))


def _build_demand_profiles(station_slots: DataFrame) -> DataFrame:
    """Build each station's ``total_demand`` profile, summing all of an hour's slots in one conditional aggregation."""
    weekday_sums = [
        F.sum(when(col("weekday") == weekday, col("demand")))
        for weekday in range(_ANY_WEEKDAY)
    ]
    stations = (
        station_slots.repartition(*STATION_KEYS)
        .groupBy(*STATION_KEYS, "hour")
        .agg(
            array(*weekday_sums, F.sum("demand")).alias("slots"),
            F.sum("demand").alias("demand"),
        )
        .groupBy(*STATION_KEYS)
        .agg(
            collect_list(struct("hour", "slots")).alias("hours"),
            F.sum("demand").alias("demand"),
        )
    )
    slots_by_hour = map_from_entries("hours")
    null_weekdays = [lit(None).cast("long")] * _ANY_WEEKDAY
    empty_hour_slots = array(*null_weekdays, lit(None))
    any_hour_slots = array(*null_weekdays, "demand")
    hourly_slots = [
        coalesce(try_element_at(slots_by_hour, lit(hour)), empty_hour_slots)
        for hour in range(_ANY_HOUR)
    ]
    return stations.select(
        *STATION_KEYS, concat(*hourly_slots, any_hour_slots).alias("total_demand")
    )


def _infer_level_from_keys() -> Column:
    """Return the level whose keys match the row's non-null key columns, or null if none does."""
    non_null_keys = concat_ws(
        ",", *(when(col(key).isNotNull(), key) for key in STATION_SLOT_KEYS)
    )
    level_by_keys = map_from_arrays(
        lit([",".join(keys) for keys in LEVELS.values()]), lit(list(LEVELS))
    )
    return try_element_at(level_by_keys, non_null_keys).alias("baseline_level")


def _pack_profiles(slots: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Collapse per-slot rows into one row per group, with a profile array for each value column."""

    def to_profile(name: str) -> Column:
        return transform(
            sequence(lit(0), lit(_ALL_TIME_SLOT)),
            lambda slot: try_element_at(name, slot),
        )

    value_cols = [name for name in slots.columns if name not in (*group_keys, "slot")]
    maps = [
        map_from_entries(collect_list(struct("slot", name))).alias(name)
        for name in value_cols
    ]
    # Pass the maps through a generator (inline) so the optimiser does not rebuild them for every slot.
    packed = (
        slots.groupBy(*group_keys)
        .agg(array(struct(*maps)).alias("maps"))
        .select(*group_keys, inline("maps"))
    )
    return packed.withColumns({name: to_profile(name) for name in value_cols})


def _unpack_profile(df: DataFrame, level_cols: Sequence[str]) -> DataFrame:
    hour = expr("if(hour BETWEEN 0 AND 23, hour, NULL)")
    weekday = expr("if(weekday BETWEEN 0 AND 6, weekday, NULL)")

    def get_level_value(keys: Sequence[str]) -> Column:
        slot = _slot_index(
            hour if "hour" in keys else _ANY_HOUR,
            weekday if "weekday" in keys else _ANY_WEEKDAY,
        )
        return get("profile", slot)

    return df.withColumns(
        {name: get_level_value(_LOOKUP_KEYS[name]) for name in level_cols}
    ).drop("profile")
