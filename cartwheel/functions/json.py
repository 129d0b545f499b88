"""Typed fields from JSON text, and the one place that decides what valid JSON is.

Text is parsed once per row into a variant; each field is taken only when its
JSON type fits (a string for text fields, an integer for whole numbers), and
is NULL when the text is NULL, not valid JSON, lacks the field, holds JSON null
or holds another type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant types that hold a JSON integer.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
DIGITS = r"\A[0-9]+\z"
HOST = r"(?i)\A[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)"


def parse(text: Column) -> Column:
    """The value of text that is valid JSON from its first to its last character; else NULL.

    Spark's parser stops at the end of the first value, so the text is set in
    an array before a mark made from its own hash: anything behind the value
    keeps the mark from being the second item. An object that repeats a field
    is valid, with the last value, when ``spark.sql.variant.allowDuplicateKeys``
    is on (as in :func:`cartwheel.session.build_session`), and else invalid.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    # A lambda names the parsed pair, so that it is parsed once and used twice.
    return F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "string") == mark, F.variant_get(p, "$[0]", "variant")))[0]


def kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def is_number(kind_name: Column) -> Column:
    return kind_name.isin(INTEGER_TYPES) | kind_name.rlike(r"\A(?:DECIMAL|DOUBLE|FLOAT)")


def absent(doc: Column, path: str) -> Column:
    """No value at ``path``, or JSON null."""
    value = F.variant_get(doc, path, "variant")
    return value.isNull() | F.is_variant_null(value)


def json_string(doc: Column, path: str) -> Column:
    """A JSON string at ``path``; NULL for any other type."""
    return F.when(kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def json_integer(doc: Column, path: str, spark_type: str = "bigint") -> Column:
    """A JSON integer at ``path`` as ``spark_type``; NULL for any other type or overflow."""
    return F.when(kind(doc, path).isin(INTEGER_TYPES), F.try_variant_get(doc, path, spark_type))


def json_integer_or_digits(doc: Column, path: str, spark_type: str = "bigint") -> Column:
    """A JSON integer, or a string of decimal digits, as ``spark_type``."""
    text = json_string(doc, path)
    return F.coalesce(json_integer(doc, path, spark_type), F.when(text.rlike(DIGITS), text.try_cast(spark_type)))


def url_host(url: Column) -> Column:
    """Lower-cased host part of a URL, without user or port; NULL when there is none."""
    host = F.regexp_extract(url, HOST, 1)
    return F.when(host != "", F.lower(host))
