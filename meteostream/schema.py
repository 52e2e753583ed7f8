"""Declared schemas of the tables and messages the jobs read and write."""

from pyspark.sql import types as T

# The nine reading fields in Avro wire order.
READING_FIELDS = ("lon", "lat", "temp", "pressure", "humidity", "temp_min", "temp_max", "id", "datetime")

READING_STRUCT = T.StructType([T.StructField(f, T.IntegerType(), True) for f in READING_FIELDS])

RAW_MESSAGES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
])

AVRO_MESSAGES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
])

STATION_READINGS = T.StructType(
    [T.StructField("reading_id", T.LongType())]
    + [T.StructField(f, T.IntegerType()) for f in READING_FIELDS]
    + [T.StructField("arrival_ts", T.TimestampType())]
)

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("elevation_m", T.IntegerType()),
    T.StructField("utc_offset_s", T.IntegerType()),
])

MEASURE_KEY = ("start_window", "idcity", "lon", "lat")

MEASURE_STORE = T.StructType([
    T.StructField("start_window", T.TimestampType()),
    T.StructField("idcity", T.IntegerType()),
    T.StructField("lon", T.IntegerType()),
    T.StructField("lat", T.IntegerType()),
    T.StructField("maxtemp", T.IntegerType()),
    T.StructField("mintemp", T.IntegerType()),
    T.StructField("avghumed", T.FloatType()),
    T.StructField("avgpres", T.FloatType()),
    T.StructField("updated_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "raw_messages": RAW_MESSAGES,
    "avro_messages": AVRO_MESSAGES,
    "station_readings": STATION_READINGS,
    "stations": STATIONS,
    "measure_store": MEASURE_STORE,
}
