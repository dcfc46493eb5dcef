"""Table layouts: the raw trip record, the fact and the dimensions."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The 19 columns of a raw yellow-trip record, in table order.
RAW_SCHEMA = T.StructType([
    T.StructField("vendorid", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.StringType()),
    T.StructField("tpep_dropoff_datetime", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", MONEY),
    T.StructField("ratecodeid", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.IntegerType()),
    T.StructField("dolocationid", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", MONEY),
    T.StructField("extra", MONEY),
    T.StructField("mta_tax", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("tolls_amount", MONEY),
    T.StructField("improvement_surcharge", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("congestion_surcharge", MONEY),
    T.StructField("airport_fee", MONEY),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw table rows also carry the name of the object they were loaded from.
RAW_WITH_SOURCE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount"]

# Fact column order: derived time columns, then the raw values.
FACT_COLUMNS = [
    "trip_id", "trip_date", "pickup_ts", "dropoff_ts", "pickup_hour", "pickup_weekday_num",
    "trip_duration_min", "vendorid", "passenger_count", "trip_distance", "store_and_fwd_flag",
    "ratecodeid", "payment_type", "pulocationid", "dolocationid", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "airport_fee", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime", "loaded_at",
]

# Trip numbering order: pickup time and four identifying columns, then the
# remaining raw columns in table order, all ascending with NULLs last.
TRIP_ORDER = ["pickup_ts", "vendorid", "pulocationid", "dolocationid", "passenger_count"] + [
    c for c in RAW_COLUMNS
    if c not in ("vendorid", "pulocationid", "dolocationid", "passenger_count")
]

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Column names used by the published zone lookup CSV.
ZONE_CSV_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
