"""Normalize the three telemetry logs to a common schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from doorpulse.functions.sql import any_of, literal, quoted
from doorpulse.operators.cleaning import coerce_numbers
from doorpulse.operators.frames import (
    columns_matching_keywords,
    existing_columns,
    union_all,
)
from doorpulse.schemas import GARAGE_LOG, SENSORS

Logs = Mapping[str, DataFrame]
Sensors = Mapping[str, Sequence[str]]

HAS_DOOR_AND_TIME = "door_id IS NOT NULL AND event_time IS NOT NULL"

# Columns that jobs read in addition to door_id and event_time. A log may lack any of these.
OPTIONAL_COLUMNS = {
    "door_type": "string",
    "usage_scenario": "string",
    "motor_command": "string",
    "cycle_counter": "int",
    "motor_torque": "double",
    "motor_temperature": "double",
    "motor_current": "double",
    "vibration_level": "double",
    "emergency_stop_activated": "boolean",
    "safety_photocell_blocked": "boolean",
    "upload_date": "date",
}

# Keywords that anomaly detection uses to identify sensor columns in the garage log.
SENSOR_KEYWORDS = ("radar", "sensor", "photocell", "curtain", "loop", "mat")


def union_logs(logs: Logs, sensors: Sensors = SENSORS) -> DataFrame:
    """Union all logs under a common schema, adding ``log_name`` and a 0/1 ``sensor_activated`` flag.

    Columns are matched by name, flags may be booleans or 0/1, and NaN becomes null. Supports streaming DataFrames.
    """
    unioned_df = union_all(
        _normalize_log_schema(name, log_df, sensors.get(name, ()))
        for name, log_df in logs.items()
    )
    return coerce_numbers(
        unioned_df,
        [name for name, dtype in OPTIONAL_COLUMNS.items() if dtype == "double"],
    )


def to_readings(logs: Logs, sensors: Sensors = SENSORS) -> DataFrame:
    """Union the logs, drop rows without a door ID or event time, and add ``event_date``. Duplicates are kept."""
    return filter_valid_events(union_logs(logs, sensors)).selectExpr(
        "*", "date(event_time) AS event_date"
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the readings or incidents with a non-null ``door_id`` and ``event_time``."""
    return events.filter(HAS_DOOR_AND_TIME)


def get_anomaly_sensors(logs: Logs) -> Sensors:
    """Return the sensor columns for anomaly detection: matched by keyword for the garage log, otherwise as declared."""
    if GARAGE_LOG not in logs:
        return SENSORS
    return {
        **SENSORS,
        GARAGE_LOG: columns_matching_keywords(logs[GARAGE_LOG], SENSOR_KEYWORDS),
    }


def _normalize_log_schema(
    log_name: str, log_df: DataFrame, sensor_cols: Sequence[str]
) -> DataFrame:
    available_cols = set(log_df.columns)
    any_sensor_active = any_of(
        f"try_cast({quoted(sensor)} AS boolean)"
        for sensor in existing_columns(log_df, sensor_cols)
    )
    return log_df.selectExpr(
        f"{literal(log_name)} AS log_name",
        "door_id",
        "try_cast(event_time AS timestamp_ntz) AS event_time",
        *(
            f"try_cast({column if column in available_cols else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in OPTIONAL_COLUMNS.items()
        ),
        f"IF({any_sensor_active}, 1, 0) AS sensor_activated",
    )
