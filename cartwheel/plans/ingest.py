"""Batch jobs over the topic messages: decoding and the combined interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import messages as msg
from cartwheel.sources.tables import read_table


def decode_interaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every decodable message of both topics."""
    events, _ = msg.decode_messages(read_table(spark, data_dir, "interaction_messages"))
    return events


def interaction_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that could not be decoded, with their coordinates and a reason."""
    _, rejects = msg.decode_messages(read_table(spark, data_dir, "interaction_messages"))
    return rejects


def union_interaction_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded click and purchase events as one table in the lake schema."""
    events, _ = msg.decode_messages(read_table(spark, data_dir, "interaction_messages"))
    clicks = events.where(F.col("topic") == msg.CLICK_TOPIC)
    purchases = events.where(F.col("topic") == msg.PURCHASE_TOPIC)
    return msg.union_interactions(clicks, purchases)


# The decoder stated in SQL over the message table.

DECODED_MESSAGES_SQL = r"""
    WITH m AS (
      SELECT topic, "partition", "offset", "timestamp" AS broker_ts, try(decode(value)) AS txt
      FROM interaction_messages),
    j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS doc FROM m),
    f AS (
      SELECT *,
        CASE WHEN json_type(doc, '$.user_id') IN ('UBIGINT', 'BIGINT')
               THEN try_cast(json_extract(doc, '$.user_id') AS BIGINT)
             WHEN json_type(doc, '$.user_id') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(doc, '$.user_id'), '[0-9]+')
               THEN try_cast(json_extract_string(doc, '$.user_id') AS BIGINT) END AS uid,
        CASE WHEN json_type(doc, '$.product_id') IN ('UBIGINT', 'BIGINT')
               THEN try_cast(json_extract(doc, '$.product_id') AS BIGINT)
             WHEN json_type(doc, '$.product_id') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(doc, '$.product_id'), '[0-9]+')
               THEN try_cast(json_extract_string(doc, '$.product_id') AS BIGINT) END AS pid,
        json_extract_string(doc, '$.timestamp') AS ts_text
      FROM j WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
    SELECT uid AS user_id, pid AS product_id,
           json_extract_string(doc, '$.event_type') AS event_type,
           try_cast(CASE WHEN regexp_matches(ts_text, '(?i)(z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN ts_text
                         ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AS "timestamp",
           json_extract_string(doc, '$.session_id') AS session_id,
           CASE WHEN json_type(doc, '$.metadata') <> 'NULL' THEN CAST(json_extract(doc, '$.metadata') AS VARCHAR)
                END AS metadata,
           topic, "partition", "offset", broker_ts
    FROM f WHERE uid IS NOT NULL"""

DECODE_INTERACTION_MESSAGES_SQL = DECODED_MESSAGES_SQL

UNION_INTERACTION_STREAMS_SQL = f"""
    SELECT user_id, product_id, event_type, "timestamp", session_id, metadata
    FROM ({DECODED_MESSAGES_SQL}) WHERE topic IN ('clickstream-events', 'purchase-events')"""
