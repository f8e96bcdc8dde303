"""eventflow: event analytics for taxi, telemetry, sensor and text feeds on Spark.

Every operator is a plain function over DataFrames. Batch jobs and Structured
Streaming jobs share the same column expressions, so a stream's final result
equals the batch result over the same rows.
"""

__version__ = "0.1.0"
