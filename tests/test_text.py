"""Dashboard and trainer text matches Python's own rendering."""

import random

from pyspark.sql import functions as F

from tickbar.functions.text import fixed_decimals, r2_line, shortest_text


def test_two_decimals_round_half_even_from_binary(spark):
    rnd = random.Random(3)
    values = [227.125, 2.0, 1.005, 1.015, 0.125, -0.125, 1e-9, 123456.785] + [
        round(rnd.uniform(0, 1000), rnd.choice([2, 3, 4])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed_decimals("x", 2)).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_missing_values_render_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(fixed_decimals("x", 2)).collect()] == ["nan", "nan"]
    assert [r[0] for r in df.select(r2_line("x")).collect()] == ["R2 Score: nan"] * 2


def test_shortest_text_is_python_repr(spark):
    values = [17.18224790480844, 101.0, 0.1 + 0.2, 1e16, 1e-5, 123456789.125, -3.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(shortest_text(F.col("x"))).collect()] == [repr(v) for v in values]


def test_r2_line_four_decimals(spark):
    df = spark.createDataFrame([(0.008577,), (-0.042957,), (0.00005,)], "x double")
    assert [r[0] for r in df.select(r2_line("x")).collect()] == [
        f"R2 Score: {v:.4f}" for v in (0.008577, -0.042957, 0.00005)]
