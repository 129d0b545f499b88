"""Feature jobs over the interaction lake and the catalog.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import utc_timestamp
from cartwheel.operators import features as feat
from cartwheel.session import run_folder
from cartwheel.sources.lake import overwrite_table, read_back
from cartwheel.sources.tables import scan_interactions, scan_products, scan_users

# The as-of time of the data set: the end of the last loaded day.
AS_OF = "2026-12-01 00:00:00"


def user_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user viewed each product."""
    return feat.user_product_views(scan_interactions(spark, data_dir))


def user_product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user bought each product."""
    return feat.user_product_purchases(scan_interactions(spark, data_dir))


def session_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between the first and last dwell marker of each session."""
    return feat.session_dwell(scan_interactions(spark, data_dir))


def user_product_avg_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session dwell of each user on each product."""
    return feat.user_product_avg_time(feat.session_dwell(scan_interactions(spark, data_dir)))


def enrich_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions with their catalog category; unknown products drop out."""
    return feat.enrich_with_category(scan_interactions(spark, data_dir), scan_products(spark, data_dir))


def user_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_category_views(scan_interactions(spark, data_dir), scan_products(spark, data_dir))


def user_category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_category_purchases(scan_interactions(spark, data_dir), scan_products(spark, data_dir))


def user_last_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_last_interaction(scan_interactions(spark, data_dir))


def user_recency(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Seconds since each user's last interaction at the data set's as-of time."""
    last = feat.user_last_interaction(scan_interactions(spark, data_dir))
    return feat.user_recency(last, utc_timestamp(as_of))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, purchases and mean dwell per pair, NULL where a measure is absent."""
    events = scan_interactions(spark, data_dir)
    return feat.pair_features(
        feat.user_product_views(events), feat.user_product_purchases(events),
        feat.user_product_avg_time(feat.session_dwell(events)))


def build_user_features_wide(interactions: DataFrame, products: DataFrame) -> DataFrame:
    pairs = feat.pair_features(
        feat.user_product_views(interactions), feat.user_product_purchases(interactions),
        feat.user_product_avg_time(feat.session_dwell(interactions)))
    return feat.user_features_wide(
        pairs, feat.user_category_views(interactions, products),
        feat.user_category_purchases(interactions, products),
        feat.user_last_interaction(interactions))


def write_feature_table(features: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole feature table at ``path`` and return it as read back."""
    overwrite_table(features, path)
    return read_back(features.sparkSession, path, schema=features.schema)


def user_features_wide(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The daily feature job: six features joined per user, written as one table."""
    features = build_user_features_wide(scan_interactions(spark, data_dir), scan_products(spark, data_dir))
    return write_feature_table(features, table_path or f"{run_folder(spark, 'features')}/user_features_wide")


def user_product_features(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The training-grain feature table: one row per seen pair, zeros for gaps."""
    features = feat.user_product_features(scan_interactions(spark, data_dir), scan_products(spark, data_dir))
    return write_feature_table(features, table_path or f"{run_folder(spark, 'features')}/user_product_features")


def metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of the event metadata JSON."""
    return feat.metadata_features(scan_interactions(spark, data_dir))


def attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of the catalog attributes JSON."""
    return feat.attribute_features(scan_products(spark, data_dir))


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of the user demographics JSON and the normalised email."""
    return feat.demographic_features(scan_users(spark, data_dir))


# The same results stated in SQL, over tables registered under their names.

_DWELL_SESSIONS = """
    SELECT user_id, product_id, session_id,
           min("timestamp") AS start_time, max("timestamp") AS end_time,
           CAST(floor(epoch_us(max("timestamp")) / 1000000) - floor(epoch_us(min("timestamp")) / 1000000) AS BIGINT)
             AS time_spent
    FROM user_interactions WHERE event_type IN ('view_start', 'view_end')
    GROUP BY user_id, product_id, session_id"""

_VIEWS = """
    SELECT user_id, product_id, count(*) AS view_count
    FROM user_interactions WHERE event_type = 'view' GROUP BY user_id, product_id"""

_PURCHASES = """
    SELECT user_id, product_id, count(*) AS purchase_count
    FROM user_interactions WHERE event_type = 'purchase' GROUP BY user_id, product_id"""

_AVG_TIME = f"""
    SELECT user_id, product_id, avg(time_spent) AS avg_time_spent_sec
    FROM ({_DWELL_SESSIONS}) GROUP BY user_id, product_id"""

_CATEGORY_VIEWS = """
    SELECT i.user_id, p.category, count(*) AS category_view_count
    FROM user_interactions i JOIN products p ON i.product_id = p.product_id
    WHERE i.event_type = 'view' GROUP BY i.user_id, p.category"""

_CATEGORY_PURCHASES = """
    SELECT i.user_id, p.category, count(*) AS category_purchase_count
    FROM user_interactions i JOIN products p ON i.product_id = p.product_id
    WHERE i.event_type = 'purchase' GROUP BY i.user_id, p.category"""

_LAST = """
    SELECT user_id, max("timestamp") AS last_interaction_time FROM user_interactions GROUP BY user_id"""

_PAIRS = f"""
    WITH v AS ({_VIEWS}), p AS ({_PURCHASES}), a AS ({_AVG_TIME}),
    vp AS (
      SELECT coalesce(v.user_id, p.user_id) AS user_id, coalesce(v.product_id, p.product_id) AS product_id,
             v.view_count, p.purchase_count
      FROM v FULL JOIN p ON v.user_id = p.user_id AND v.product_id = p.product_id)
    SELECT coalesce(vp.user_id, a.user_id) AS user_id, coalesce(vp.product_id, a.product_id) AS product_id,
           vp.view_count, vp.purchase_count, a.avg_time_spent_sec
    FROM vp FULL JOIN a ON vp.user_id = a.user_id AND vp.product_id = a.product_id"""

USER_PRODUCT_VIEWS_SQL = _VIEWS
USER_PRODUCT_PURCHASES_SQL = _PURCHASES
SESSION_DWELL_SQL = _DWELL_SESSIONS
USER_PRODUCT_AVG_TIME_SQL = _AVG_TIME
USER_CATEGORY_VIEWS_SQL = _CATEGORY_VIEWS
USER_CATEGORY_PURCHASES_SQL = _CATEGORY_PURCHASES
USER_LAST_INTERACTION_SQL = _LAST
PAIR_FEATURES_SQL = _PAIRS

ENRICH_WITH_CATEGORY_SQL = """
    SELECT i.user_id, i.product_id, i.event_type, i."timestamp", i.session_id, i.metadata, p.category
    FROM user_interactions i JOIN products p ON i.product_id = p.product_id"""

USER_RECENCY_SQL = f"""
    SELECT user_id, last_interaction_time,
           CAST(epoch(TIMESTAMPTZ '{AS_OF}+00') - floor(epoch_us(last_interaction_time) / 1000000) AS BIGINT)
             AS recency_sec
    FROM ({_LAST})"""

USER_FEATURES_WIDE_SQL = f"""
    WITH pf AS ({_PAIRS}), cv AS ({_CATEGORY_VIEWS}), cp AS ({_CATEGORY_PURCHASES}), li AS ({_LAST}),
    j1 AS (
      SELECT coalesce(pf.user_id, cv.user_id) AS user_id, pf.product_id, pf.view_count, pf.purchase_count,
             pf.avg_time_spent_sec, cv.category AS view_category, cv.category_view_count
      FROM pf FULL JOIN cv ON pf.user_id = cv.user_id),
    j2 AS (
      SELECT coalesce(j1.user_id, cp.user_id) AS user_id, j1.product_id, j1.view_count, j1.purchase_count,
             j1.avg_time_spent_sec, j1.view_category, j1.category_view_count,
             cp.category AS purchase_category, cp.category_purchase_count
      FROM j1 FULL JOIN cp ON j1.user_id = cp.user_id)
    SELECT coalesce(j2.user_id, li.user_id) AS user_id, j2.product_id, j2.view_count, j2.purchase_count,
           j2.avg_time_spent_sec, j2.view_category, j2.category_view_count, j2.purchase_category,
           j2.category_purchase_count, li.last_interaction_time
    FROM j2 FULL JOIN li ON j2.user_id = li.user_id"""

USER_PRODUCT_FEATURES_SQL = f"""
    WITH pf AS ({_PAIRS}), cv AS ({_CATEGORY_VIEWS}), cp AS ({_CATEGORY_PURCHASES}), li AS ({_LAST}),
    cat AS (SELECT product_id, min(category) AS category FROM products GROUP BY product_id)
    SELECT pf.user_id, pf.product_id, cat.category,
           coalesce(pf.view_count, 0) AS view_count, coalesce(pf.purchase_count, 0) AS purchase_count,
           coalesce(pf.avg_time_spent_sec, 0) AS avg_time_spent_sec,
           coalesce(cv.category_view_count, 0) AS category_view_count,
           coalesce(cp.category_purchase_count, 0) AS category_purchase_count,
           li.last_interaction_time
    FROM pf
    LEFT JOIN cat ON cat.product_id = pf.product_id
    LEFT JOIN cv ON cv.user_id = pf.user_id AND cv.category = cat.category
    LEFT JOIN cp ON cp.user_id = pf.user_id AND cp.category = cat.category
    LEFT JOIN li ON li.user_id = pf.user_id
    WHERE pf.user_id IS NOT NULL AND pf.product_id IS NOT NULL"""


def _json_str(col: str, path: str) -> str:
    return f"CASE WHEN json_type({col}, '{path}') = 'VARCHAR' THEN json_extract_string({col}, '{path}') END"


def _json_int(col: str, path: str, sql_type: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type({col}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract({col}, '{path}') AS {sql_type}) END")


METADATA_FEATURES_SQL = f"""
    WITH m AS (SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS doc FROM user_interactions)
    SELECT user_id, product_id, event_type, "timestamp", session_id,
           {_json_str('doc', '$.page_url')} AS page_url,
           {_json_str('doc', '$.referrer')} AS referrer,
           lower(nullif(regexp_extract({_json_str('doc', '$.referrer')},
                 '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^/?#:]*)', 2), '')) AS referrer_host,
           {_json_str('doc', '$.device')} AS device,
           {_json_int('doc', '$.order_id')} AS order_id,
           {_json_int('doc', '$.quantity', 'INTEGER')} AS quantity
    FROM m"""

ATTRIBUTE_FEATURES_SQL = f"""
    WITH p AS (SELECT *, CASE WHEN json_valid(attributes) THEN attributes END AS doc FROM products)
    SELECT product_id, price, {_json_str('doc', '$.color')} AS color, {_json_str('doc', '$.size')} AS size,
           {_json_int('doc', '$.weight_g')} AS weight_g, {_json_int('doc', '$.dims.w')} AS dims_w,
           {_json_int('doc', '$.dims.h')} AS dims_h
    FROM p"""

DEMOGRAPHIC_FEATURES_SQL = f"""
    WITH u AS (SELECT *, CASE WHEN json_valid(demographics) THEN demographics END AS doc FROM users)
    SELECT user_id,
           CASE WHEN json_type(doc, '$.age') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(doc, '$.age') AS INTEGER)
                WHEN json_type(doc, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.age'), '[0-9]+')
                  THEN try_cast(json_extract_string(doc, '$.age') AS INTEGER) END AS age,
           {_json_str('doc', '$.gender')} AS gender,
           {_json_str('doc', '$.location.country')} AS country,
           {_json_str('doc', '$.location.city')} AS city,
           lower(trim(email)) AS email_norm
    FROM u"""
