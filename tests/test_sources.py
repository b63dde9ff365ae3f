"""Readers: declared schemas and the JDBC split settings."""

from __future__ import annotations

from roadpulse.sources import jdbc
from roadpulse.sources.tables import SCHEMAS, read_table


def test_tables_read_with_declared_schemas(spark, odd):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, odd, name).schema.simpleString() == schema.simpleString()


def test_jdbc_split_options():
    assert jdbc.split_options() == {"partitionColumn": "vehicle_id", "lowerBound": "0", "upperBound": "149",
                                    "numPartitions": "5", "fetchsize": "200"}
    assert jdbc.split_options(splits=40)["numPartitions"] == "40"


def test_jdbc_reader_builds_without_connecting(spark):
    assert jdbc.dimension_reader(spark, "jdbc:postgresql://db.invalid/vehicles", properties={"user": "u"})
