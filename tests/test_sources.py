"""Readers refuse malformed lookups and schema mismatches instead of skipping or casting."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hangar import schemas
from hangar.sources.readers import SchemaMismatch, read_csv_lookup, read_table


def _write(path, text):
    with open(path, "w", newline="") as handle:
        handle.write(text)


def test_csv_lookup_reads_clean_file(spark, scratch):
    # Made-up registry rows with CRLF line ends, as the lookups are delivered.
    path = f"{scratch}/aircraft.csv"
    _write(path, "aircraft_reg_code,manufacturer_serial_number,aircraft_model,aircraft_manufacturer\r\n"
                 "XY-AAA,MSN 0001,A320,Airbus\r\nXY-BBB,MSN 0002,B737,Boeing \r\n")
    rows = [tuple(r) for r in read_csv_lookup(spark, path, schemas.AIRCRAFT_REGISTRY).collect()]
    assert rows == [("XY-AAA", "MSN 0001", "A320", "Airbus"), ("XY-BBB", "MSN 0002", "B737", "Boeing ")]


def test_csv_lookup_fails_on_wrong_column_count(spark, scratch):
    path = f"{scratch}/aircraft.csv"
    _write(path, "aircraft_reg_code,manufacturer_serial_number,aircraft_model,aircraft_manufacturer\n"
                 "XY-AAA,MSN 0001,A320\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_lookup(spark, path, schemas.AIRCRAFT_REGISTRY).collect()


def test_csv_lookup_fails_on_non_integer_id(spark, scratch):
    path = f"{scratch}/staff.csv"
    _write(path, "reporteurid,airport\n12,BCN\ntwelve,LIS\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_lookup(spark, path, schemas.MAINTENANCE_STAFF).collect()


def test_malformed_csv_fails_whatever_columns_are_read(spark, scratch):
    path = f"{scratch}/staff.csv"
    _write(path, "reporteurid,airport\n12,BCN\ntwelve,LIS\n")
    staff = read_csv_lookup(spark, path, schemas.MAINTENANCE_STAFF)
    for query in (staff.select("airport").collect, staff.count):
        with pytest.raises((PySparkException, Py4JJavaError)):
            query()


def test_parquet_with_wrong_type_is_refused(spark, scratch):
    spark.createDataFrame([(1, "BCN")], "reporteurid int, airport string").write.parquet(f"{scratch}/staff")
    with pytest.raises(SchemaMismatch, match="reporteurid is int"):
        read_table(spark, f"{scratch}/staff", schemas.MAINTENANCE_STAFF)


def test_parquet_with_missing_column_is_refused(spark, scratch):
    spark.createDataFrame([(1,)], "reporteurid bigint").write.parquet(f"{scratch}/staff")
    with pytest.raises(SchemaMismatch, match="missing column airport"):
        read_table(spark, f"{scratch}/staff", schemas.MAINTENANCE_STAFF)
