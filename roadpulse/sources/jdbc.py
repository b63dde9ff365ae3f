"""The vehicle dimension read from the operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader

from roadpulse.operators.dimension import DIMENSION_COLUMNS

# The fleet's scan settings: five splits over vehicle_id 0-149, 200 rows per fetch.
SPLIT_COLUMN = "vehicle_id"
LOWER_BOUND = 0
UPPER_BOUND = 149
SPLITS = 5
FETCH_SIZE = 200


def split_options(lower_bound: int = LOWER_BOUND, upper_bound: int = UPPER_BOUND, splits: int = SPLITS,
                  fetch_size: int = FETCH_SIZE) -> dict[str, str]:
    """Reader options for ``splits`` parallel id-range queries over vehicle_id.

    The bounds only set the split stride: Spark's first and last splits are
    open-ended, so ids outside the bounds are still read, exactly once.
    """
    return {"partitionColumn": SPLIT_COLUMN, "lowerBound": str(lower_bound), "upperBound": str(upper_bound),
            "numPartitions": str(splits), "fetchsize": str(fetch_size)}


def dimension_reader(spark: SparkSession, url: str, table: str = "vehicle_description",
                     properties: dict[str, str] | None = None, **splits) -> DataFrameReader:
    """A JDBC reader of the dimension; ``properties`` carries user, password,
    driver and TLS settings, ``splits`` overrides :func:`split_options`."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**split_options(**splits)).options(**(properties or {})))


def read_dimension_jdbc(spark: SparkSession, url: str, table: str = "vehicle_description",
                        properties: dict[str, str] | None = None, **split_options) -> DataFrame:
    """The dimension as stored, text byte for byte, ids as bigint."""
    df = dimension_reader(spark, url, table, properties, **split_options).load()
    return df.selectExpr("CAST(vehicle_id AS BIGINT) AS vehicle_id", *DIMENSION_COLUMNS[1:])
