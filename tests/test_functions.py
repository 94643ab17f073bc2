"""Scalar conversions: exact serial-date truncation, rounding and text forms."""

import datetime as dt
import math
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sprintlens.functions import (
    clean_name,
    format_fixed3,
    format_millis,
    millis_text,
    normalise_session_kind,
    round3,
    serial_to_epoch_ms,
    serial_to_timestamp,
    speed_kmh,
    sprint_label,
)

DAY_MS = 86_400_000


def exact_ms(x: float, nearest: bool = False) -> int:
    """Milliseconds since 1970 of a serial date, from its exact binary value."""
    v = (Fraction(x) - 25569) * DAY_MS
    if nearest:
        v += Fraction(1, 2)
    return math.floor(v)


def python_round3(x: float) -> float:
    return float(f"{x:.3f}")


def _ms_of(spark, values, nearest=False):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, x DOUBLE")
    rounding = "nearest" if nearest else "truncate"
    rows = df.select("i", serial_to_epoch_ms(F.col("x"), rounding).alias("ms")).collect()
    return {r.i: r.ms for r in rows}


def test_serial_edge_values(spark):
    # Serial dates and their expected wall-clock times, truncated and rounded.
    cases = [
        (0.0, "1899-12-30 00:00:00.000", "1899-12-30 00:00:00.000"),
        (60.0, "1900-02-28 00:00:00.000", "1900-02-28 00:00:00.000"),
        (25569.0, "1970-01-01 00:00:00.000", "1970-01-01 00:00:00.000"),
        (45292.5, "2024-01-01 12:00:00.000", "2024-01-01 12:00:00.000"),
        (45292.41666782, "2024-01-01 10:00:00.099", "2024-01-01 10:00:00.100"),
        (45292.999999999, "2024-01-01 23:59:59.999", "2024-01-02 00:00:00.000"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "x DOUBLE")
    rows = df.select(
        format_millis(serial_to_timestamp(F.col("x"))).alias("t"),
        format_millis(serial_to_timestamp(F.col("x"), "nearest")).alias("n"),
    ).collect()
    assert [(r.t, r.n) for r in rows] == [(c[1], c[2]) for c in cases]


def test_serial_truncation_is_exact_on_a_10hz_grid(spark):
    # A two-hour 10 Hz grid stored with 10 decimals, as tracker exports do.
    base = 46385.3379
    values = [round(base + i * 0.1 / 86400, 10) for i in range(72_000)]
    got = _ms_of(spark, values)
    assert all(got[i] == exact_ms(v) for i, v in enumerate(values))
    got_n = _ms_of(spark, values, nearest=True)
    assert all(got_n[i] == exact_ms(v, True) for i, v in enumerate(values))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=1.0, max_value=80000.0), min_size=50, max_size=400))
def test_serial_truncation_random(spark, values):
    got = _ms_of(spark, values)
    assert all(got[i] == exact_ms(v) for i, v in enumerate(values))


def test_serial_missing_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x DOUBLE")
    assert [r.t for r in df.select(serial_to_timestamp(F.col("x")).alias("t")).collect()] == [None, None]


def test_round3_matches_python_formatting_sweep(spark):
    # Speeds from 0 to 1.2 m/s in steps of 0.00001, converted to km/h.
    n = 120_001
    kmh = [i / 1e5 * 3.6 for i in range(n)]
    expected = spark.createDataFrame(
        [(i, python_round3(v)) for i, v in enumerate(kmh)], "i INT, want DOUBLE"
    )
    got = spark.range(n).select(
        F.col("id").cast("int").alias("i"),
        round3((F.col("id") / F.lit(1e5)) * F.lit(3.6)).alias("got"),
    )
    bad = got.join(expected, "i").where(F.col("got") != F.col("want")).count()
    assert bad == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-500.0, max_value=500.0, allow_nan=False), min_size=50, max_size=400))
def test_round3_random(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, x DOUBLE")
    rows = df.select("i", round3(F.col("x")).alias("r")).collect()
    assert all(r.r == python_round3(values[r.i]) for r in rows)


def test_threshold_sees_the_rounded_speed(spark):
    df = spark.createDataFrame([(6.9999,), (6.9997,), (7.0,), (None,), (float("nan"),)], "s DOUBLE")
    rows = [r.k for r in df.select(speed_kmh(F.col("s")).alias("k")).collect()]
    assert rows == [25.2, 25.199, 25.2, None, None]


def test_text_forms(spark):
    df = spark.createDataFrame(
        [(25.19964, 1000, 3, dt.datetime(2024, 1, 1, 10, 0, 0, 200000))],
        "v DOUBLE, ms BIGINT, n BIGINT, ts TIMESTAMP_NTZ",
    )
    r = df.select(
        format_fixed3(F.col("v")).alias("a"),
        millis_text(F.col("ms")).alias("b"),
        millis_text(F.lit(-500).cast("long")).alias("c"),
        sprint_label(F.col("n")).alias("d"),
        format_millis(F.col("ts")).alias("e"),
        format_fixed3(F.lit(None).cast("double")).alias("f"),
        format_fixed3(F.lit(float("nan"))).alias("g"),
    ).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.g) == (
        "25.200", "1.000", "-0.500", "Sprint 3", "2024-01-01 10:00:00.200", "nan", "nan"
    )


def test_format_fixed3_matches_python(spark):
    rng = random.Random(3)
    values = [rng.uniform(0, 200) for _ in range(2000)] + [0.0, 0.0005, 0.0015, 1e6 + 0.0005]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v DOUBLE")
    rows = df.select("i", format_fixed3(F.col("v")).alias("t")).collect()
    assert all(r.t == f"{values[r.i]:.3f}" for r in rows)


def test_name_and_kind_cleaning(spark):
    # Invented roster names and session kinds with stray blanks.
    df = spark.createDataFrame(
        [("  Jiří   Novák ", " Speed Drill"), ("ANNA  B", None)], "name STRING, kind STRING"
    )
    rows = df.select(
        clean_name(F.col("name")).alias("n"), normalise_session_kind(F.col("kind")).alias("k")
    ).collect()
    assert [(r.n, r.k) for r in rows] == [("Jiří Novák", "speed drill"), ("ANNA B", "unknown")]
