"""Named batch jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per broker topic dump (``vehicle_records``,
``gps_records``, ``traffic_records``, ``weather_records``, ``emergency_records``).
"""
