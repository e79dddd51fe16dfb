"""Warehouse table schemas: columns, types, string lengths, mandatory fields and primary keys."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``length`` is the maximum length in characters; it is reported on but never enforced."""

    name: str
    type: str = "string"
    length: int | None = None
    mandatory: bool = False


@dataclass(frozen=True)
class Declaration:
    """A table's columns, in source file order, and its optional primary key."""

    fields: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def mandatory(self) -> list[str]:
        return [field.name for field in self.fields if field.mandatory]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


PEDESTRIAN_LOG = "pedestrian_operations_log"
INDUSTRIAL_LOG = "industrial_operations_log"
GARAGE_LOG = "garage_operations_log"
LOGS = (PEDESTRIAN_LOG, INDUSTRIAL_LOG, GARAGE_LOG)
INCIDENTS = "incident_events"
REGISTRY = "doors_registry"
MAINTENANCE = "maintenance_history"
ALERT_TYPES = "alert_types"
CONTEXTS = "context_criticality"
USAGE_CATALOG = "door_type_usage_catalog"
RISK_FACTORS = "risk_factors"
INSTALLED_BASE = "installed_base"
LANDING = "landing_lines"

PEDESTRIAN_DOOR = "Pedestrian Slider"
INDUSTRIAL_DOOR = "Industrial Roller"
GARAGE_DOOR = "Garage Lifter"

# The presence and safety sensors that each family of controllers logs.
SENSORS = {
    PEDESTRIAN_LOG: (
        "motion_radar_detected",
        "pir_presence_detected",
        "presence_ir_active",
        "pressure_mat_activated",
        "safety_photocell_blocked",
        "infrared_curtain_triggered",
    ),
    INDUSTRIAL_LOG: (
        "industrial_radar_detected",
        "inductive_loop_triggered",
        "photoelectric_barrier_blocked",
        "infrared_curtain_triggered",
        "bottom_sensitive_edge_triggered",
        "anti_fall_triggered",
    ),
    GARAGE_LOG: ("safety_photocell_blocked", "sensitive_edge_triggered"),
}


def _build_log_schema(log_name: str, *measurement_fields: Field) -> Declaration:
    return Declaration(
        (
            Field("event_time", "timestamp_ntz", mandatory=True),
            Field("door_id", length=50, mandatory=True),
            Field("door_type"),
            Field("usage_scenario"),
            Field("motor_command"),
            Field("encoder_position", "int"),
            Field("encoder_speed", "double"),
            Field("motor_torque", "double"),
            Field("motor_temperature", "double"),
            Field("emergency_stop_activated", "boolean"),
            *measurement_fields,
            *(Field(sensor, "boolean") for sensor in SENSORS[log_name]),
        )
    )


# Logs and incidents are stored with an additional upload_date column, the date the row arrived.
TABLES = {
    PEDESTRIAN_LOG: _build_log_schema(
        PEDESTRIAN_LOG,
        Field("cycle_counter", "int"),
        Field("vibration_level", "double"),
    ),
    INDUSTRIAL_LOG: _build_log_schema(
        INDUSTRIAL_LOG,
        Field("cycle_counter", "int"),
        Field("motor_current", "double"),
        Field("vibration_level", "double"),
    ),
    GARAGE_LOG: _build_log_schema(GARAGE_LOG),
    INCIDENTS: Declaration(
        (
            Field("incident_id", length=50, mandatory=True),
            Field("event_time", "timestamp_ntz", mandatory=True),
            Field("door_id", length=50, mandatory=True),
            Field("country_id", length=10),
            Field("alert_type_id", length=20, mandatory=True),
            Field("door_type"),
            Field("usage_scenario"),
            Field("installation_environment"),
        ),
        key=("incident_id",),
    ),
    REGISTRY: Declaration(
        (
            Field("door_id", length=50, mandatory=True),
            Field("country_id", length=10, mandatory=True),
            Field("country_name", length=100),
            Field("door_type", length=100, mandatory=True),
            Field("usage_scenario", length=50),
            Field("installation_environment", length=100),
            Field("customer_type", length=50),
            Field("context_criticality_id", length=20),
        ),
        key=("door_id",),
    ),
    MAINTENANCE: Declaration(
        (
            Field("door_id", length=50, mandatory=True),
            Field("last_maintenance_date", "timestamp_ntz", mandatory=True),
            Field("maintenance_type", length=50, mandatory=True),
            Field("number_of_past_failures", "int"),
            Field("days_since_last_failure", "int"),
            Field("days_to_next_failure", "double"),
            Field("failed_next_30_days", "int"),
        ),
        key=("door_id",),
    ),
    ALERT_TYPES: Declaration(
        (
            Field("alert_type_id", length=20, mandatory=True),
            Field("alert_type", length=100, mandatory=True),
            Field("description", length=255),
            Field("technical_severity", length=50, mandatory=True),
            Field("potential_operational_impact", length=50),
            Field("safety_related", length=10),
        ),
        key=("alert_type_id",),
    ),
    CONTEXTS: Declaration(
        (
            Field("context_criticality_id", length=20, mandatory=True),
            Field("customer_type", length=50, mandatory=True),
            Field("environment_type", length=100, mandatory=True),
            Field("criticality_level", length=50),
            Field("sla_category", length=50),
        ),
        key=("context_criticality_id",),
    ),
    USAGE_CATALOG: Declaration(
        (
            Field("door_type", length=100, mandatory=True),
            Field("usage_scenario", length=50, mandatory=True),
            Field("installation_environment", length=100, mandatory=True),
            Field("criticality_level", length=50),
            Field("operational_complexity", length=50),
            Field("maintenance_intensity", length=50),
            Field("estimated_cycles_day", "int"),
        ),
        key=("door_type", "usage_scenario", "installation_environment"),
    ),
    RISK_FACTORS: Declaration(
        (
            Field("risk_factor_id", length=20, mandatory=True),
            Field("risk_factor", length=100, mandatory=True),
            Field("description", length=255),
            Field("door_type", length=100),
            Field("usage_scenario", length=50),
            Field("risk_dimension", length=50),
        ),
        key=("risk_factor_id",),
    ),
    INSTALLED_BASE: Declaration(
        (
            Field("country_id", length=10, mandatory=True),
            Field("country_name", length=100),
            Field("door_type", length=100, mandatory=True),
            Field("usage_scenario", length=50),
            Field("installation_environment", length=100),
            Field("installed_doors", "int", mandatory=True),
            Field("customer_type", length=50),
        ),
        key=("country_id", "door_type", "usage_scenario", "installation_environment"),
    ),
}

LANDING_DDL = "line_id bigint, table_name string, file_name string, line_no int, line_text string, upload_date date"
