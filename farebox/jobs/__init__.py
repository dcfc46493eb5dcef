"""Entry points: each job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per input (``landed_trips``,
``landed_trips_v2``, ``bucket_listings``, ``taxi_zones``, ``zone_updates``).
Jobs that publish tables write them under the session's checkpoint folder
(``spark.checkpoint.dir``) and return the stored copy.
"""
