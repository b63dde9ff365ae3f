"""The vehicle dimension: seeding, insert-if-absent loads, versions and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.plates import cyclic_pick, license_plate
from roadpulse.operators.alerts import DETAIL_COLUMNS
from roadpulse.operators.ordered import with_latest_state, with_rank_and_next

# Brands cycled through by the dimension seed, in seeding order.
DEFAULT_BRANDS = ("Renault", "Mercedes-Benz", "Volvo", "MAN", "Scania")

# Driver names cycled through by the dimension seed, in seeding order.
DEFAULT_DRIVERS = (
    "Frieda Baldi", "Cherrita Gallaccio", "Matt Cleugh", "Dulciana Murfill", "Germayne Streetley",
    "Brenna Woolfall", "Gerhardt Tenbrug", "Hayley Tuma", "Winny Cadigan", "Bonnibelle Macek",
    "Lionel Byneth", "Trev Roper", "Lena MacFadzean", "Benton Allcorn", "Avis Moyler",
    "Marchall Rochewell", "Adele Bohl", "Barnett Mcall", "Frieda Pirrone", "Pattin Eringey",
    "Kalila Fewings", "Giacobo Beuscher", "Rozalin Hair", "Egon Beagan", "Owen Strotton",
    "Fernando Rosensaft", "Carleton Gwyther", "Kata Coll", "Rossie Hobben", "Stephanie Gookey",
    "Robyn Milazzo", "Tilda OLunney", "Nolan Kidney", "Jori Ottiwill", "Benito Graveson",
    "Zechariah Wrate", "Chelsae Napton", "Jeremy Heffernon", "Derk McAviy", "Constantin Mears",
    "Fitz Ballin", "Essy Bettles", "Gene Klemt", "Nikolai Arnopp", "Gustave Westhofer",
    "Simona Mayhow", "Cort Bainbridge", "Sibyl Vockins", "Andriette Gaze", "Shaughn De Simoni",
    "Nathaniel Hallowell", "Charley Dudill", "Cirstoforo Joblin", "Hyacinthia Kinastan", "Dur Lasselle",
    "Gay Chadburn", "Livvie Hawyes", "Aldrich MacVay", "Riva Rossant", "Johanna Reichartz",
    "Trent Gantlett", "Aryn Haskell", "Byrann Barock", "Gerda Cleugher", "Sonnie Guildford",
    "Vergil Borge", "Lurline Rocco", "Geoff Eddy", "Zea Leighton", "Leif Baden",
    "Quint Bidgod", "Talbot Cashell", "Sheridan Foulsham", "Camile Shrimplin", "Marcel Nayshe",
    "Lea Murrish", "Lucais Midson", "Zeb Rylatt", "Nertie Zuker", "Babara Henderson",
    "Electra Ridgley", "Jere Standingford", "Cyril Yellowlea", "Isadora Peegrem", "Caria Smewings",
    "Karena Kauffman", "Haywood Snowball", "Winslow Starcks", "Alis Ponton", "Marietta Lezemere",
    "Emilee Broadbridge", "Faye Beaument", "Shannah Beatson", "West Doy", "Chryste Wren",
    "Trumann Labba", "Anatollo Beckwith", "Konstanze Dunsford", "Raychel Roset", "Heindrick Ravenscroft",
)

DIMENSION_COLUMNS = ["vehicle_id", *DETAIL_COLUMNS]


def derive(ids: DataFrame, brands: Sequence[str] = DEFAULT_BRANDS,
           drivers: Sequence[str] = DEFAULT_DRIVERS) -> DataFrame:
    """Brand, driver and plate as functions of each id in ``ids`` (column vehicle_id)."""
    i = F.col("vehicle_id")
    return ids.select("vehicle_id", cyclic_pick(brands, i).alias("vehicle_brand"),
                      cyclic_pick(drivers, i).alias("driver_name"), license_plate(i).alias("license_plate"))


def insert_absent(existing: DataFrame, candidates: DataFrame, origin: str) -> DataFrame:
    """The existing rows unchanged plus the candidate rows whose id is absent.

    ``candidates`` must hold at most one row per id. Existing rows always
    win, so loading the same candidates again changes nothing.
    """
    keep = existing.select(*DIMENSION_COLUMNS, F.lit("existing").alias("origin"))
    ids = existing.select("vehicle_id")
    new = (candidates.join(ids, "vehicle_id", "left_anti")
           .select(*DIMENSION_COLUMNS, F.lit(origin).alias("origin")))
    return keep.unionByName(new)


def complete_rows(updates: DataFrame) -> DataFrame:
    """Incoming rows the dimension can hold: no null detail."""
    return updates.where(F.col("vehicle_brand").isNotNull() & F.col("driver_name").isNotNull()
                         & F.col("license_plate").isNotNull())


def incomplete_rows(updates: DataFrame) -> DataFrame:
    """Incoming rows rejected for a null detail."""
    return updates.where(F.col("vehicle_brand").isNull() | F.col("driver_name").isNull()
                         | F.col("license_plate").isNull())


def earliest_per_vehicle(updates: DataFrame) -> DataFrame:
    """Per vehicle the row with the earliest updated_at, ties by the smallest
    (brand, driver, plate) as UTF-8 bytes. A partial ``min`` of a struct."""
    first = updates.groupBy("vehicle_id").agg(
        F.min(F.struct("updated_at", *DETAIL_COLUMNS)).alias("_first"))
    return first.select("vehicle_id", *[F.col("_first")[c].alias(c) for c in DETAIL_COLUMNS])


# Sort key of the table row, which is in force before any update.
_BEGINNING = -(2 ** 62)
# Slice width of the version scan: one day of update time, in microseconds.
_ONE_DAY_MICROS = 86_400_000_000


def descriptions(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Every description with the instant it took effect (valid_from).

    Dimension rows are in force from the beginning (valid_from null, source
    'table'); then come the updates (source 'update'). Exact repeats count
    once; of several rows for one instant, the smallest (brand, driver,
    plate), nulls first, stays.
    """
    table_rows = dimension.select("vehicle_id", F.lit(None).cast("timestamp").alias("valid_from"),
                                  *DETAIL_COLUMNS, F.lit("table").alias("source"))
    per_instant = (updates.groupBy("vehicle_id", "updated_at")
                   .agg(F.min(F.struct(*DETAIL_COLUMNS)).alias("_d"))
                   .select("vehicle_id", F.col("updated_at").alias("valid_from"),
                           *[F.col("_d")[c].alias(c) for c in DETAIL_COLUMNS], F.lit("update").alias("source")))
    return table_rows.unionByName(per_instant)


def _start(to_number=F.unix_micros):
    return F.coalesce(to_number(F.col("valid_from")), F.lit(_BEGINNING))


def versions(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """The :func:`descriptions` of every vehicle, numbered, with their intervals in force.

    Version 1 is the dimension row when there is one; then the updates by
    updated_at. valid_to is the next version's valid_from. Numbering and
    valid_to come from one sliced ordered scan, so a vehicle with very many
    updates is spread over tasks.
    """
    keyed = descriptions(dimension, updates).withColumn("_start", _start())
    ranked = with_rank_and_next(keyed, "vehicle_id", ["_start"], "valid_from", "version", "valid_to",
                                slice_ms=_ONE_DAY_MICROS)
    return ranked.select("vehicle_id", F.col("version").cast("int").alias("version"), "valid_from", "valid_to",
                         *DETAIL_COLUMNS, "source")


def enrich_as_of(alerts: DataFrame, described: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Each alert with the description in force at its event time, nulls if none was.

    ``described`` holds :func:`descriptions` or :func:`versions`. An ordered
    scan carries each vehicle's last description forward to its alerts.
    """
    # The first whole millisecond at which a description is in force.
    first_ms = _start(lambda at: F.unix_millis(at + F.expr("INTERVAL '0.000999' SECOND")))
    states = described.select("vehicle_id", first_ms.alias(ts_col), _start().alias("_from"), *DETAIL_COLUMNS)
    return with_latest_state(alerts, states, "vehicle_id", ts_col, "_from", DETAIL_COLUMNS)
