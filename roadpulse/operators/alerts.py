"""Alert rules over speeds and engine readings, the alert history and latest state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_COLUMNS = ["vehicle_id", "alert_type", "alert_value", "ts", "source_seq"]
DETAIL_COLUMNS = ["vehicle_brand", "driver_name", "license_plate"]


@dataclass(frozen=True)
class Rule:
    """Raise ``alert_type`` when ``column`` is strictly above ``threshold``.

    The alert value is the reading truncated toward zero to an int. A null
    reading raises nothing; for a floating-point column (``floating``) NaN,
    which Spark orders above every number, raises nothing either. Integer
    rules stay plain comparisons, so they reach the Parquet scan.
    """

    alert_type: str
    column: str
    threshold: float
    floating: bool = False

    def fires(self) -> Column:
        value = F.col(self.column)
        above = value > F.lit(self.threshold)
        return above & ~F.isnan(value) if self.floating else above

    def value(self) -> Column:
        return F.col(self.column).try_cast("int")


# The fleet's alert thresholds: speed in km/h, engine temperature, average RPM.
SPEEDING = Rule("EXCESSIVE_SPEED", "speed_kmh", 120, floating=True)
OVERHEAT = Rule("ENGINE_OVERHEAT", "engine_temperature", 210)
HIGH_RPM = Rule("EXCESSIVE_RPM", "average_rpm", 7500)
SENSOR_RULES = (OVERHEAT, HIGH_RPM)


def detect(df: DataFrame, rules: Sequence[Rule], seq_col: str = "seq") -> DataFrame:
    """Apply several rules in one pass over ``df``.

    Each row yields one alert per firing rule (zero, one or more), with the
    row's vehicle_id and ts and its ``seq`` as source_seq. Rows firing no
    rule are dropped first by a disjunction of the rules, which reaches the
    Parquet scan; the rest explode an array of optional alerts, one slot per
    rule. The input is scanned once however many rules there are, and no
    lambda functions are involved.
    """
    any_fires = None
    for rule in rules:
        any_fires = rule.fires() if any_fires is None else any_fires | rule.fires()
    slots = F.array(*[
        F.when(rule.fires(), F.struct(F.lit(rule.alert_type).alias("alert_type"),
                                      rule.value().alias("alert_value")))
        for rule in rules
    ])
    return (df.where(any_fires)
            .select("vehicle_id", "ts", F.col(seq_col).alias("source_seq"), F.explode(slots).alias("_a"))
            .where(F.col("_a").isNotNull())
            .select("vehicle_id", F.col("_a.alert_type").alias("alert_type"),
                    F.col("_a.alert_value").alias("alert_value"), "ts", "source_seq"))


def speed_alerts(speeds: DataFrame, rule: Rule = SPEEDING) -> DataFrame:
    """EXCESSIVE_SPEED alerts from per-fix speeds (strictly above the limit)."""
    return (speeds.where(rule.fires())
            .select("vehicle_id", F.lit(rule.alert_type).alias("alert_type"), rule.value().alias("alert_value"),
                    "ts", F.col("seq").alias("source_seq")))


def sensor_alerts(readings: DataFrame, rules: Sequence[Rule] = SENSOR_RULES) -> DataFrame:
    """Overheat and high-RPM alerts from engine readings; one reading can raise both."""
    return detect(readings, rules)


def all_alerts(speeds: DataFrame, readings: DataFrame) -> DataFrame:
    """The alert history: speeding alerts and sensor alerts in one table."""
    return speed_alerts(speeds).unionByName(sensor_alerts(readings))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A ``max_by`` aggregate, so partial results combine map-side and a hot key
    never lands in one task whole. Idempotent: applying it to its own output
    changes nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    best = (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("_w")))
    return best.select(*[F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in columns])


def latest_alert(alerts: DataFrame) -> DataFrame:
    """Each vehicle's latest alert: greatest (ts, source_seq, alert_type)."""
    return latest_per_key(alerts, "vehicle_id", ["ts", "source_seq", "alert_type"])
