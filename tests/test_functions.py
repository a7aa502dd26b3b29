"""Column helpers on hand-made edge values (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepulse.functions import (
    parse_date,
    parse_flag,
    parse_number,
    percent_of,
    round_half_even,
    round_report,
    safe_divide,
)
from carepulse.functions.parsing import utc_month


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_parse_number_accepts_decimal_text_only(spark):
    values = ["12", " 15", "12.5", "-3", "20 min", "n/a", "", None, "NaN", "30.0", "1e3", ".5", "+4 "]
    got = _one_column(spark, values, parse_number)
    assert got == [12.0, 15.0, 12.5, -3.0, None, None, None, None, None, 30.0, None, 0.5, 4.0]


def test_parse_flag_true_only_for_true_and_one(spark):
    values = ["True", "TRUE", "true", "1", "False", "0", "yes", "1.0", None, " true"]
    got = _one_column(spark, values, parse_flag)
    assert got == [True, True, True, True, False, False, False, False, False, False]


def test_parse_date_is_strict(spark):
    values = ["2024-01-05", "2027-15-99", "31/12/2024", "2024-06-12 14:30:00", "", None, "2024-02-30", "2024-1-05"]
    got = _one_column(spark, values, parse_date)
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None, None, None]


def test_rounding_policies(spark):
    values = [0.125, 2.675, 1.005, 14.285714285714286, -0.125]
    assert _one_column(spark, values, lambda c: round_half_even(c, 2), "double") == [0.12, 2.68, 1.0, 14.29, -0.12]
    assert _one_column(spark, values, lambda c: round_report(c, 2), "double") == [0.13, 2.68, 1.01, 14.29, -0.13]


def test_ratios_never_raise_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a int, b int")
    got = df.select(safe_divide(F.col("a"), F.col("b")).alias("r"), percent_of(F.col("a"), F.col("b")).alias("p")).collect()
    assert [tuple(r) for r in got] == [(None, None), (0.25, 25.0), (None, None)]


def test_utc_month_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(utc_month(F.col("t"))).first()[0] == "2024-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_number_agrees_with_a_plain_python_reading(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pattern = re.compile(r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$")

    def expected(text):
        if text is None:
            return None
        m = pattern.match(text)
        return float(m.group(1)) if m else None

    texts = st.one_of(
        st.none(),
        st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?[ ]{0,2}\Z"),
        st.text(alphabet="0123456789 .-+eNa/min", max_size=8),
    )

    @settings(max_examples=40, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=30))
    def check(values):
        got = _one_column(spark, values, parse_number)
        assert got == [expected(v) for v in values]

    check()
