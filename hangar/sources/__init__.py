"""Sources and sinks: declared-schema readers for files, JDBC and CSV lookups."""

from hangar.sources.readers import (
    FleetSources,
    SchemaMismatch,
    conform,
    read_csv_lookup,
    read_jdbc,
    read_table,
    scan_aircraft_lookup,
    scan_flights,
    scan_maintenance,
    scan_personnel_lookup,
    scan_reports,
)

__all__ = [
    "FleetSources",
    "SchemaMismatch",
    "conform",
    "read_csv_lookup",
    "read_jdbc",
    "read_table",
    "scan_aircraft_lookup",
    "scan_flights",
    "scan_maintenance",
    "scan_personnel_lookup",
    "scan_reports",
]
