"""streetlake: vehicle-telemetry lake built on Spark DataFrames and Structured Streaming.

The package decodes keyed JSON broker records of five city feeds (vehicle, gps,
traffic camera, weather, emergency) into typed rows, enriches vehicle readings
with weather and emergency context through exact-time, time-window and as-of
joins, lands raw and enriched data in checkpointed Parquet datasets, and builds
fleet, incident and data-quality reports over them.

Layout:
  sources/    feed definitions, record readers (batch, file stream, Kafka), decoding
  functions/  column expressions (text, coordinates, time, geometry)
  operators/  DataFrame -> DataFrame building blocks (joins, latest rows, sequences)
  plans/      named batch jobs taking (spark, tables_dir)
  streaming/  landing, streaming jobs, warehouse load, lake catalog
"""

__version__ = "0.1.0"
