"""Declared schemas of the operational sources and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Operational sources, as the flight-operations and maintenance systems deliver them.
FLIGHT_LEGS = _schema(
    ("flight_id", StringType()),
    ("aircraftregistration", StringType()),
    ("scheduleddeparture", TimestampNTZType()),
    ("scheduledarrival", TimestampNTZType()),
    ("actualdeparture", TimestampNTZType()),
    ("actualarrival", TimestampNTZType()),
    ("departureairport", StringType()),
    ("arrivalairport", StringType()),
    ("delaycode", StringType()),
    ("cancelled", BooleanType()),
    ("passengers", LongType()),
    ("recorded_at", TimestampNTZType()),
)

MAINTENANCE_SLOTS = _schema(
    ("slotid", LongType()),
    ("aircraftregistration", StringType()),
    ("scheduleddeparture", TimestampNTZType()),
    ("scheduledarrival", TimestampNTZType()),
    ("programmed", BooleanType()),
    ("kind", StringType()),
    ("airport", StringType()),
)

POSTFLIGHT_REPORTS = _schema(
    ("workorderid", LongType()),
    ("aircraftregistration", StringType()),
    ("reporteurclass", StringType()),
    ("reporteurid", LongType()),
    ("reportingdate", DateType()),
    ("ata_chapter", StringType()),
    ("description", StringType()),
)

AIRCRAFT_REGISTRY = _schema(
    ("aircraft_reg_code", StringType()),
    ("manufacturer_serial_number", StringType()),
    ("aircraft_model", StringType()),
    ("aircraft_manufacturer", StringType()),
)

MAINTENANCE_STAFF = _schema(
    ("reporteurid", LongType()),
    ("airport", StringType()),
)

SOURCE_SCHEMAS = {
    "flight_legs": FLIGHT_LEGS,
    "maintenance_slots": MAINTENANCE_SLOTS,
    "postflight_reports": POSTFLIGHT_REPORTS,
    "aircraft_registry": AIRCRAFT_REGISTRY,
    "maintenance_staff": MAINTENANCE_STAFF,
}

# Columns the warehouse build needs from each operational table.
FLIGHT_COLUMNS = [
    "aircraftregistration",
    "actualdeparture",
    "actualarrival",
    "scheduleddeparture",
    "scheduledarrival",
    "delaycode",
    "cancelled",
]
SLOT_COLUMNS = ["aircraftregistration", "scheduleddeparture", "scheduledarrival", "programmed"]
REPORT_COLUMNS = ["aircraftregistration", "reporteurclass", "reporteurid", "reportingdate"]

HOURS = DecimalType(10, 2)

# Days on which each aircraft departs, kept for incremental refreshes.
FLIGHT_DAYS = _schema(
    ("aircraft_id", StringType()),
    ("departure_day", DateType()),
    ("first_departure", TimestampNTZType()),
    ("months", ArrayType(StringType())),
)

# Warehouse tables: (schema, primary key).
DIM_AIRCRAFT = _schema(("aircraft_id", StringType()), ("model", StringType()), ("manufacturer", StringType()))
DIM_REPORTEUR = _schema(("reporteur_id", LongType()), ("type", StringType()), ("airport_code", StringType()))
DIM_MONTH = _schema(("month_code", StringType()), ("year", IntegerType()))
DIM_DATE = _schema(("date_code", DateType()), ("month_code", StringType()))
FACT_FLIGHT_DAILY = _schema(
    ("aircraft_id", StringType()),
    ("date_code", DateType()),
    ("flight_hours", HOURS),
    ("flight_cycles", IntegerType()),
)
FACT_FLIGHT_MONTHLY = _schema(
    ("aircraft_id", StringType()),
    ("month_code", StringType()),
    ("flight_hours", HOURS),
    ("flight_cycles", IntegerType()),
    ("adoss", HOURS),
    ("adosu", HOURS),
    ("delays", IntegerType()),
    ("cancellations", IntegerType()),
    ("total_delay_minutes", IntegerType()),
)
FACT_LOGBOOK = _schema(
    ("aircraft_id", StringType()),
    ("month_code", StringType()),
    ("reporteur_id", LongType()),
    ("logbook_entries", IntegerType()),
)
REJECT_LOG = _schema(
    ("rule", StringType()),
    ("aircraft_id", StringType()),
    ("departure", TimestampNTZType()),
    ("next_departure", TimestampNTZType()),
    ("reporteur_id", LongType()),
)

WAREHOUSE_TABLES = {
    "dim_aircraft": (DIM_AIRCRAFT, ["aircraft_id"]),
    "dim_reporteur": (DIM_REPORTEUR, ["reporteur_id"]),
    "dim_month": (DIM_MONTH, ["month_code"]),
    "dim_date": (DIM_DATE, ["date_code"]),
    "fact_flight_daily": (FACT_FLIGHT_DAILY, ["aircraft_id", "date_code"]),
    "fact_flight_monthly": (FACT_FLIGHT_MONTHLY, ["aircraft_id", "month_code"]),
    "fact_logbook": (FACT_LOGBOOK, ["aircraft_id", "month_code", "reporteur_id"]),
}

# Every dimension reference of the warehouse: (child, child columns, parent, parent columns).
FOREIGN_KEYS = [
    ("fact_flight_daily", ["aircraft_id"], "dim_aircraft", ["aircraft_id"]),
    ("fact_flight_daily", ["date_code"], "dim_date", ["date_code"]),
    ("fact_flight_monthly", ["aircraft_id"], "dim_aircraft", ["aircraft_id"]),
    ("fact_flight_monthly", ["month_code"], "dim_month", ["month_code"]),
    ("fact_logbook", ["aircraft_id"], "dim_aircraft", ["aircraft_id"]),
    ("fact_logbook", ["month_code"], "dim_month", ["month_code"]),
    ("fact_logbook", ["reporteur_id"], "dim_reporteur", ["reporteur_id"]),
    ("dim_date", ["month_code"], "dim_month", ["month_code"]),
]
