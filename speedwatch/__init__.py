"""Road-camera speed enforcement on Spark.

Readings from numbered cameras along one road are matched by number plate
with time-bounded joins, compared with per-camera limits, merged into one
violation document per vehicle per UTC day, and summarised into map, trend
and audit tables. Every job is a DataFrame plan over Parquet tables, and the
same detection plan runs on Structured Streaming input.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
