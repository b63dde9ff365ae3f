"""Jobs that maintain the vehicle dimension and enrich against its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import dimension as dm
from roadpulse.plans import common
from roadpulse.session import run_folder, stored_once


def dimension_seed_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Seed the dimension: derived brand, driver and plate for every reporting
    vehicle the dimension lacks; existing rows untouched. Writes the final
    dimension and returns it as written."""
    out = output_dir or run_folder(spark, "dimension_seed")
    ids = (common.locations(spark, tables_dir).select("vehicle_id")
           .unionByName(common.sensors(spark, tables_dir).select("vehicle_id"))
           .where(F.col("vehicle_id").isNotNull()).distinct())
    final = dm.insert_absent(common.dimension(spark, tables_dir), dm.derive(ids), "seeded")
    final.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dimension_insert_absent(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load incoming descriptions, inserting only vehicles the dimension lacks.

    Rows with a null detail go to a quarantine table; each new vehicle gets
    its earliest complete row. Writes the final dimension and returns it.
    """
    out = output_dir or run_folder(spark, "dimension_load")
    updates = common.table(spark, tables_dir, "description_updates")
    dm.incomplete_rows(updates).write.mode("overwrite").parquet(f"{out}/quarantine")
    candidates = dm.earliest_per_vehicle(dm.complete_rows(updates))
    final = dm.insert_absent(common.dimension(spark, tables_dir), candidates, "inserted")
    final.write.mode("overwrite").parquet(f"{out}/dimension")
    return spark.read.parquet(f"{out}/dimension")


def dimension_versions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every description each vehicle had, with the interval it was in force; written as a table."""
    out = output_dir or run_folder(spark, "dimension_versions")
    v = dm.versions(common.dimension(spark, tables_dir), common.table(spark, tables_dir, "description_updates"))
    v.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def enrich_refreshing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts enriched with the vehicle description in force at each alert's event time.

    A time-versioned dimension makes a cache unnecessary in batch: every
    alert sees the version valid at its own instant, i.e. zero staleness,
    within the 600-second bound a refreshing cache would allow.
    """
    described = dm.descriptions(common.dimension(spark, tables_dir),
                                common.table(spark, tables_dir, "description_updates"))
    return dm.enrich_as_of(stored_once(common.alerts(spark, tables_dir), "alerts"), described)
