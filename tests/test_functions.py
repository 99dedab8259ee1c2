"""Column helpers: feed time parsing, rounding, document ids and JSON types."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from isoterma.functions import document_id, parse_feed_time, round_half_even, round_half_up
from isoterma.functions.json import as_document_time, as_integer, as_number, as_string, field, json_type


def test_parse_feed_time_accepts_only_the_full_month_first_form(spark):
    texts = [
        ("03/11/2024 01:05:00 PM", dt.datetime(2024, 3, 11, 13, 5)),
        ("03/11/2024 12:00:00 AM", dt.datetime(2024, 3, 11, 0, 0)),
        ("03/11/2024 12:30:15 PM", dt.datetime(2024, 3, 11, 12, 30, 15)),
        ("12/31/2024 11:59:59 PM", dt.datetime(2024, 12, 31, 23, 59, 59)),
        ("2024-03-11 13:05", None),
        ("", None),
        ("3/11/2024 01:05:00 PM", None),
        ("02/30/2024 01:05:00 PM", None),
        ("03/11/2024 13:05:00 PM", None),
        ("03/11/2024 01:05:00 PM ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_time("t")).collect()]
    assert got == [want for _, want in texts]


def test_rounding_resolves_ties_on_the_decimal_value(spark):
    df = spark.createDataFrame([(2.345,), (2.355,), (-2.345,), (0.125,), (None,)], "x double")
    up = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert up == [2.35, 2.36, -2.35, 0.13, None]
    assert even == [2.34, 2.36, -2.34, 0.12, None]


def test_document_id_is_the_sha256_prefix_of_collection_and_code(spark):
    df = spark.createDataFrame([("0011000017",), ("7",)], "c string")
    got = [r[0] for r in df.select(document_id("estaciones", F.col("c"))).collect()]
    want = [hashlib.sha256(f"estaciones:{c}".encode()).hexdigest()[:24] for c in ["0011000017", "7"]]
    assert got == want


def test_json_field_types_tell_missing_from_null_and_numbers_from_text(spark):
    # Made-up reading documents covering each JSON type.
    docs = [
        '{"a": 1, "b": "x", "c": 1.5, "d": null, "e": true, "f": [1], "g": {"h": 1}}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string").select(F.parse_json("doc").alias("v"))
    kinds = df.select(*[json_type(field(F.col("v"), k)).alias(k) for k in "abcdefgz"]).first()
    assert tuple(kinds) == ("integer", "string", "decimal", "null", "boolean", "array", "object", None)
    typed = df.select(
        as_integer(field(F.col("v"), "a")),
        as_integer(field(F.col("v"), "c")),
        as_string(field(F.col("v"), "a")),
        as_number(field(F.col("v"), "a")),
        as_number(field(F.col("v"), "b")),
    ).first()
    assert tuple(typed) == (1, None, None, 1.0, None)


def test_document_time_needs_a_real_iso_like_time(spark):
    texts = ['"2024-03-11T13:05:00Z"', '"2024-03-11 13:05:00"', '"2024-02-30T13:05:00Z"', '"ayer"', "20240311"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.parse_json("t").alias("v"))
    got = [r[0] for r in df.select(as_document_time(F.col("v"))).collect()]
    moment = dt.datetime(2024, 3, 11, 13, 5, tzinfo=dt.timezone.utc)
    assert [g.replace(tzinfo=dt.timezone.utc) if g else None for g in got] == [moment, moment, None, None, None]
