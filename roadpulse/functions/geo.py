"""Geographic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the haversine distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two positions given in degrees.

    h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), capped at 1 so
    rounding never pushes asin out of its domain; distance = 2 R asin(sqrt h).
    A null coordinate gives null (the cap uses ``when``, which keeps nulls).
    """
    h = (F.pow(F.sin(F.radians((lat2 - lat1) / 2)), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians((lon2 - lon1) / 2)), 2))
    capped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(capped))


def usable_position(lat: Column, lon: Column) -> Column:
    """True for a position a map can show: both coordinates present and in range."""
    return (lat.isNotNull() & lon.isNotNull()
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def grid_cell(coord: Column, cells_per_degree: int = 10) -> Column:
    """Integer grid cell of a coordinate: floor(coord * cells_per_degree)."""
    return F.floor(coord * F.lit(float(cells_per_degree))).cast("int")
