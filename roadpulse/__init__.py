"""roadpulse: fleet-telemetry analytics on Apache Spark.

GPS fixes and engine readings become per-fix speeds, speeding / overheat /
high-RPM alerts, enriched alert logs, keyed latest-state tables, search
documents and dashboard aggregates. Every operator is a DataFrame-to-DataFrame
function, so the same logic serves stored tables and Structured Streaming.
"""

__version__ = "0.1.0"
