"""Per-fix speed on an unbounded location stream.

Two rules decide what counts. :class:`SpeedState` takes fixes as they arrive and
drops those not newer than the vehicle's last one. :class:`EventTimeSpeeds` holds
fixes back until slightly late ones can no longer come, so that these count in their place.

Both continue each micro-batch from a stored table of the vehicles' last fixes. Those
are put before the new rows, so the ordered scans of batch jobs serve streams as
well, and a busy vehicle is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.alerts import latest_per_key
from roadpulse.operators.ordered import with_prior_max
from roadpulse.operators.trajectory import SPEED_COLUMNS, flatten_location, previous_fix, speed_kmh
from roadpulse.sources.replay import Feed, as_feed
from roadpulse.streaming.sinks import batch_path, read_batches, write_batch
from roadpulse.streaming.state import StateTable

FIX = "seq long, vehicle_id long, latitude double, longitude double, ts long"
SPEED = ("seq long, vehicle_id long, latitude double, longitude double, prev_latitude double, "
         "prev_longitude double, ts long, prev_ts long, speed_kmh double")
PROGRESS = "latest long, heard double, ranges long, step long, held long"


def with_speed(paired: DataFrame) -> DataFrame:
    c = F.col
    return paired.select(*SPEED_COLUMNS[:-1], speed_kmh(
        c("latitude"), c("longitude"), c("prev_latitude"), c("prev_longitude"), c("ts"), c("prev_ts")).alias("speed_kmh"))


def with_last(fixes: DataFrame, last: DataFrame) -> DataFrame:
    """The fixes of a micro-batch, marked ``_new``, and the fixes that their vehicles continue from."""
    return fixes.withColumn("_new", F.lit(True)).unionByName(last.withColumn("_new", F.lit(False)))


def ordered_speeds(last: DataFrame, fixes: DataFrame) -> DataFrame:
    """Speeds of ``fixes`` in the order of their times, each vehicle's first continuing from its ``last`` fix."""
    return with_speed(previous_fix(with_last(fixes, last)).where("_new"))


def accepted_speeds(last: DataFrame, fixes: DataFrame) -> DataFrame:
    """Speeds of the fixes that are newer than every earlier fix of their vehicle, in arrival order.

    The fix accepted before is the first of those with the greatest time so far,
    so one scan tells both whether a fix counts and what it continues from.
    """
    both = with_last(flatten_location(fixes).where("ts IS NOT NULL"), last).withColumn(
        "_fix", F.struct("ts", (-F.col("seq")).alias("first"), "latitude", "longitude"))
    seen = with_prior_max(both, "vehicle_id", "seq", "_fix", "_before")
    newer = seen.where(F.col("_new") & (F.col("_before").isNull() | (F.col("ts") > F.col("_before.ts"))))
    return with_speed(newer.select("*", *(F.col(f"_before.{c}").alias(f"prev_{c}") for c in ("latitude", "longitude", "ts"))))


def last_fixes(spark: SparkSession, root: str) -> StateTable:
    return StateTable(spark, root, FIX, ["vehicle_id"])


def newest_fixes(speeds: DataFrame) -> DataFrame:
    return latest_per_key(speeds.select("seq", "vehicle_id", "latitude", "longitude", "ts"), "vehicle_id", ["ts", "seq"])


class SpeedState:
    """Speeds of fixes in arrival order, continued from one micro-batch to the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.last = last_fixes(spark, root)

    def speeds(self, fixes: DataFrame, batch_id: int) -> DataFrame:
        return accepted_speeds(self.last.before(batch_id), fixes)

    def remember(self, speeds: DataFrame, batch_id: int) -> None:
        self.last.write(newest_fixes(speeds), batch_id)


def start_speeds(spark: SparkSession, locations: DataFrame | Feed, root: str, available_now: bool = True) -> StreamingQuery:
    """Start writing the speeds of a location stream to ``root``/speeds, a folder per micro-batch."""
    feed, state = as_feed(locations), SpeedState(spark, f"{root}/last_fixes")

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(state.speeds(feed.rows(batch, batch_id), batch_id), f"{root}/speeds", batch_id)
        state.remember(spark.read.parquet(batch_path(f"{root}/speeds", batch_id)), batch_id)

    writer = feed.stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


class Progress(NamedTuple):
    """Where an event-time job stands: the latest time any vehicle sent, when input
    last came, ranges read, steps taken, and the step whose held fixes still wait."""

    latest: int | None = None
    heard: float | None = None
    ranges: int = 0
    step: int = 0
    held: int | None = None


class EventTimeSpeeds:
    """Speeds in device-time order, each written once and never corrected.

    In arrival order, a fix at or behind the latest time of all vehicles so far,
    minus ``delay_ms``, is late and dropped. The others are held until that
    watermark passes them, when no earlier fix can follow. After ``silence_s``
    seconds without input all held fixes are released, and later ones must be newer. A
    clock stream beside the input makes micro-batches while there is none. It is part of the
    checkpoint, so a micro-batch that is tried again decides alike. How the
    stream is cut into micro-batches changes nothing.
    """

    def __init__(self, spark: SparkSession, locations: DataFrame | Feed, root: str, delay_ms: int = 1000,
                 silence_s: float = 5, on_release: Callable[[], None] = lambda: None):
        self.spark, self.feed, self.root = spark, as_feed(locations), root
        self.delay, self.silence, self.on_release = delay_ms, silence_s, on_release
        self.last = last_fixes(spark, f"{root}/last_fixes")
        self.progress: Progress | None = None

    def start(self, available_now: bool = False) -> StreamingQuery:
        """Start the job; with ``available_now`` it stops after the present input and :meth:`held_speeds` has the rest."""
        fixes = self.feed.stream.select(F.struct("*").alias("row"), F.lit(None).cast("timestamp").alias("beat"))
        if not available_now:
            clock = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            fixes = fixes.unionByName(clock.select(F.col("timestamp").alias("beat")), allowMissingColumns=True)
        writer = fixes.writeStream.foreachBatch(self.run).option("checkpointLocation", f"{self.root}/checkpoint")
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
        return writer.trigger(**trigger).start()

    def stored_progress(self, before: int | None = None) -> Progress:
        done = read_batches(self.spark, f"{self.root}/progress", self.spark.createDataFrame([], PROGRESS).schema)
        if before is not None:
            done = done.where(F.col("batch_id") < before)
        newest = done.orderBy(F.desc("batch_id")).drop("batch_id").first()
        return Progress(*newest) if newest else Progress()

    def held(self, at: Progress) -> DataFrame:
        """The fixes that wait: those of the last stored ones that the watermark has not passed."""
        if at.held is None:
            return self.spark.createDataFrame([], FIX)
        stored = self.spark.read.schema(FIX).parquet(batch_path(f"{self.root}/held", at.held))
        return stored.where(F.col("ts") > at.latest - self.delay)

    def run(self, batch: DataFrame, batch_id: int) -> None:
        was = self.progress or self.stored_progress(before=batch_id)
        batch.persist()
        try:
            self.progress = self.step(batch, batch_id, was)
        finally:
            batch.unpersist()

    def step(self, batch: DataFrame, batch_id: int, was: Progress) -> Progress:
        came, beat = batch.agg(F.count("row"), F.unix_micros(F.max("beat")) / 1e6).first()
        silent = not came and was.heard is not None and beat is not None and beat - was.heard >= self.silence
        if not came and not (silent and was.held is not None):
            return was if was.heard is not None else was._replace(heard=beat)
        waiting, latest = self.held(was), was.latest
        if came:
            arrived = flatten_location(self.feed.rows(batch.where("row IS NOT NULL").select("row.*"), was.ranges)).where("ts IS NOT NULL")
            seen = with_prior_max(arrived.withColumn("_fleet", F.lit(0)), "_fleet", "seq", "ts", "_seen", slice_width=100_000)
            before = F.greatest("_seen", F.lit(latest).cast("long"))
            waiting = waiting.unionByName(seen.where(before.isNull() | (F.col("ts") > before - self.delay)).drop("_fleet", "_seen"))
            write_batch(waiting, f"{self.root}/held", was.step)
            waiting = self.spark.read.schema(FIX).parquet(batch_path(f"{self.root}/held", was.step))
            # The latest fix is never late itself, so it is among those that wait.
            latest = max((x for x in (latest, waiting.agg(F.max("ts")).first()[0]) if x is not None), default=None)
        else:
            latest += self.delay
        due = F.col("ts") <= (0 if latest is None else latest) - self.delay
        speeds = ordered_speeds(self.last.before(was.step), waiting.where(due))
        write_batch(speeds, f"{self.root}/speeds", batch_id)
        self.last.write(newest_fixes(self.spark.read.parquet(batch_path(f"{self.root}/speeds", batch_id))), was.step)
        now = Progress(latest, beat if beat is not None else was.heard, was.ranges + bool(came), was.step + 1,
                       was.step if came else None)
        write_batch(self.spark.createDataFrame([now], PROGRESS), f"{self.root}/progress", batch_id)
        if not came:
            self.on_release()
        return now

    def written_speeds(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/speeds", self.spark.createDataFrame([], SPEED).schema).select(*SPEED_COLUMNS)

    def held_speeds(self) -> DataFrame:
        """Speeds of the fixes that still wait, as if they were released now."""
        at = self.stored_progress()
        return ordered_speeds(self.last.before(at.step), self.held(at))
