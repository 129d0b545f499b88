"""Declared schemas of the inputs and of the records the jobs exchange."""

from pyspark.sql import types as T

INTERACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("demographics", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("body", T.StringType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("served_at", T.TimestampType()),
    T.StructField("label", T.IntegerType()),
])

CACHE_ENTRIES = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("ttl_sec", T.IntegerType()),
])

# A ranked recommendation list as the serving layer stores and returns it.
RECOMMENDATION = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])
RECOMMENDATIONS = T.ArrayType(RECOMMENDATION)

TABLES = {
    "user_interactions": INTERACTIONS,
    "products": PRODUCTS,
    "users": USERS,
    "interaction_messages": MESSAGES,
    "api_requests": API_REQUESTS,
    "metric_samples": METRIC_SAMPLES,
    "prediction_log": PREDICTION_LOG,
    "cache_entries": CACHE_ENTRIES,
}
