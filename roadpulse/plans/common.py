"""Shared building blocks of the named jobs: table reads and the standard derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.alerts import all_alerts
from roadpulse.operators.enrich import enrich
from roadpulse.operators.trajectory import vehicle_speed
from roadpulse.sources.tables import read_dimension, read_locations, read_sensors, read_table


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_locations(spark, tables_dir)


def sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sensors(spark, tables_dir)


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dimension(spark, tables_dir)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def speeds(spark: SparkSession, tables_dir: str, precision: str = "seconds") -> DataFrame:
    """Per-fix speeds of the whole location table."""
    return vehicle_speed(locations(spark, tables_dir), precision)


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole alert history: speeding alerts and sensor alerts."""
    return all_alerts(speeds(spark, tables_dir), sensors(spark, tables_dir))


def enriched_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert history with brand, driver and plate of each vehicle."""
    return enrich(alerts(spark, tables_dir), dimension(spark, tables_dir))
