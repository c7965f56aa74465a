"""Column expressions checked against exact Python arithmetic on seeded random values."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tripyard.functions.numeric import EXACT_SCALE, exact_mean, exact_sum, lenient_double, lenient_int, merged_sum, rounded_mean, rounded_ratio_decimal, rounded_ratio_double, rounded_sum
from tripyard.functions.text import double_text


def _half_away(fr: Fraction, places: int) -> Decimal:
    """``fr`` rounded half away from zero to ``places`` decimals, exactly."""
    scaled = abs(fr) * 10**places
    whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return (-1 if fr < 0 else 1) * Decimal(whole).scaleb(-places)


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(400)]
    pairs += [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1005, 100000), (3, 2), (-3, 2), (0, 5)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", rounded_ratio_decimal("n", "d", 4, 38).alias("r4"), rounded_ratio_double("n", "d", 2).alias("r2")).collect()
    for r in rows:
        fr = Fraction(r["n"], r["d"])
        assert r["r4"] == _half_away(fr, 4)
        assert r["r2"] == float(_half_away(fr, 2))


def test_exact_sums_of_written_decimals(spark):
    rng = random.Random(11)
    cents = [rng.randint(-10**9, 10**9) / 100 for _ in range(400)]
    for values in [cents, [0.1, 0.2], [1e15, 12.34565, 0.00004, -1e15], [116.1234567891, -0.0000000001], [None, 3.0], [None], [float("nan"), 1.5]]:
        df = spark.createDataFrame([(v,) for v in values], "x double")
        got = df.agg(exact_sum("x")).first()[0]["units"]
        kept = [Decimal(repr(v)) for v in values if v is not None and v == v]
        assert got == (sum(kept) * 10**EXACT_SCALE if kept else None), values


def test_sums_of_very_large_values(spark):
    lists = [
        [1e17, 1.0], [1e20, 1.0], [9e19, 9e19], [1e20, -1e20, 0.01], [-1e17, 0.25, 1e17], [1e300, 5.0], [1e200, -1.0, float("inf"), None],
        [1e15, 0.25], [-1e16, -0.5], [9e16, 0.5], [1e24] * 3, [1e19] * 100, [123.455, 1.0], [float("nan"), None], [],
    ]
    rows = [(k, part, v) for k, values in enumerate(lists) for part, v in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "k int, part int, x double")
    whole = df.groupBy("k").agg(exact_sum("x").alias("s"))
    merged = df.groupBy("k", F.col("part") % 2).agg(exact_sum("x").alias("s")).groupBy("k").agg(merged_sum("s").alias("s"))
    for sums in (whole, merged):
        for r in sums.select("k", rounded_sum("s", 2), rounded_mean("s", 2), exact_mean("s")).collect():
            kept = [Fraction(Decimal(repr(v))) for v in lists[r[0]] if v is not None and abs(v) < float("inf")]
            if not kept:
                assert tuple(r[1:]) == (None, None, None)
                continue
            total, mean = sum(kept), sum(kept) / len(kept)
            for got, want in zip(r[1:], (_half_away(total, 2) if abs(total) < 10**20 else total, _half_away(mean, 2) if abs(mean) < 10**20 else mean, mean)):
                assert abs(got - float(want)) <= 2e-16 * abs(float(want)), (lists[r[0]], r)


def test_only_plain_decimal_text_is_a_number(spark):
    texts = {"12d": None, "12f": None, "0x1p3": None, "NaN": None, "Infinity": None, "": None, "1e2": 100, " -3.7 ": -3, "+5": 5, ".5": 0, "1-2": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_int("t").alias("i"), lenient_double("t").alias("d")).collect()
    assert {r.t: r.i for r in rows} == texts
    assert {r.t for r in rows if r.d is None} == {t for t, v in texts.items() if v is None}


def test_double_text_is_shortest_decimal_with_a_fraction_digit(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-1e6, 1e6), rng.randint(0, 4)) for _ in range(200)]
    values += [12.0, 12345678.9, 1e7, -98765432.25, 0.5, 0.0, 0.001, 2.5e-3]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(double_text(F.col("x"))).collect()]
    for v, text in zip(values, got):
        expected = repr(v)
        if "e" in expected:
            expected = format(Decimal(repr(v)), "f")
        if "." not in expected:
            expected += ".0"
        assert text == expected, (v, text, expected)
