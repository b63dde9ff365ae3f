"""Distances from positions to legs, the straight lines between neighbouring road points.

Distances are in kilometres on the plane that touches the earth at the position's latitude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.geo import EARTH_RADIUS_KM

PAIRS = 100_000  # positions times legs compared in one step, which bounds the memory of a task


def leg_search(pairs: int = PAIRS) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """A function from positions and legs (arrays of degrees) to each position's first nearest leg and its distance."""
    radius = EARTH_RADIUS_KM

    def some(lat, lon, lat1, lon1, lat2, lon2):
        scale = np.cos(np.radians(lat))
        x, y = (lon1 - lon) * scale, lat1 - lat
        dx, dy = (lon2 - lon1) * scale, lat2 - lat1
        length = dx * dx + dy * dy
        # How far along the leg, from 0 to 1, its nearest point lies; a leg of no length has one point only.
        along = np.clip(-(x * dx + y * dy) / np.where(length > 0, length, 1.0), 0.0, 1.0)
        x, y = x + along * dx, y + along * dy
        squared = x * x + y * y
        best = squared.argmin(axis=1)
        return best, np.radians(np.sqrt(squared[np.arange(len(best)), best])) * radius

    def nearest(lat, lon, legs):
        step, best, distance = max(1, pairs // len(legs[0])), np.zeros(len(lat), np.int64), np.full(len(lat), np.inf)
        for a in range(0, len(lat), step):
            here = slice(a, a + step)
            for b in range(0, len(legs[0]), pairs):
                found, km = some(lat[here, None], lon[here, None], *(x[b:b + pairs] for x in legs))
                closer = km < distance[here]
                best[here] = np.where(closer, found + b, best[here])
                distance[here] = np.where(closer, km, distance[here])
        return best, distance
    return nearest


def with_nearest_leg(rows: DataFrame, legs: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Adds to each row the distance_km to the nearest leg of its place, and that leg's ``names``.

    ``rows`` have a place (a number, not null), lat and lon; ``legs`` have a place, lat1, lon1,
    lat2, lon2 and ``names``. Equal distances go to the least names. All are null for a place without legs.

    Each place's legs come before its rows in one sorted partition, so a task
    holds the legs of one place and a batch of rows, however many there are.
    """
    nearest, kept, names = leg_search(), rows.columns, list(names)
    schema = T.StructType([*rows.schema.fields, *(legs.schema[n] for n in names), T.StructField("distance_km", T.DoubleType())])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    both = legs.select("place", F.col("lat1").alias("lat"), F.col("lon1").alias("lon"), "lat2", "lon2", *names).unionByName(
        rows, allowMissingColumns=True)
    ordered = both.repartition("place").sortWithinPartitions("place", F.col("lat2").isNull(), *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            place, *ends = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "lat", "lon", "lat2", "lon2"))
            is_leg = batch.column("lat2").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((place[1:] != place[:-1]) | (is_leg[1:] != is_leg[:-1])) + 1), len(place)]
            found, distances = [[batch.column(n).slice(0, 0)] for n in names], []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if is_leg[a]:
                    held = held if place[a] == at else []
                    at = place[a]
                    held.append(([x[a:b] for x in ends], [batch.column(n).slice(a, b - a) for n in names]))
                elif place[a] == at:
                    if len(held) > 1:
                        held = [([np.concatenate(x) for x in zip(*(h[0] for h in held))],
                                 [pa.concat_arrays(x) for x in zip(*(h[1] for h in held))])]
                    best, km = nearest(ends[0][a:b], ends[1][a:b], held[0][0])
                    distances.append(pa.array(km))
                    for out, name in zip(found, held[0][1]):
                        out.append(name.take(pa.array(best)))
                else:
                    distances.append(pa.nulls(b - a, pa.float64()))
                    for out in found:
                        out.append(pa.nulls(b - a, out[0].type))
            if distances:
                own = batch.filter(pa.array(~is_leg))
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in kept), *map(pa.concat_arrays, found), pa.concat_arrays(distances)],
                    names=schema.names)
    return ordered.mapInArrow(run, schema)
