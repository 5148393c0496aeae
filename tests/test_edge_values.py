"""Edge values of the per-row rules, checked on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderloom.functions import (
    card_brand,
    cut_at_slash,
    first_role,
    number_text,
    plan_terms,
    strip_markers,
    tax_code,
    unit_price,
)
from orderloom.operators.lines import line_type


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_line_type_sub_marker_is_case_sensitive(spark):
    got = _one(spark, lambda c: line_type(F.lit("line_item"), c), ["X-subtle", "X-SUB", None, "AB:1-sub"])
    assert got == ["subscription", "regular", "regular", "subscription"]


def test_first_role(spark):
    values = ['a:2:{s:8:"customer";b:1;s:20:"wholesale_subscriber";b:1;}', "a:0:{}", "customer", None,
              'a:1:{s:8:"customer";b:0;}']
    assert _one(spark, first_role, values) == ["customer", "", "", "", "customer"]


def test_strip_markers_and_cut(spark):
    assert _one(spark, strip_markers, ["X-regular", "A-reg-sub", None]) == ["Xular", "A", None]
    assert _one(spark, cut_at_slash, ["A/5m+1", "/A", "A", ""]) == ["A", "/A", "A", ""]


def test_plan_terms(spark):
    got = _one(spark, lambda c: plan_terms(c), ["A/5m+1", "A", "CD:2/2m+1", "CD:9/3m", "CD:9/xm+", "/3m+1x"])
    assert [(r["months"], r["bonus"], r["order_qty"]) for r in got] == [
        (5, 1, 6), (0, 0, 0), (2, 1, 3), (3, 0, 3), (0, 0, 0), (3, 1, 4)]


def test_tax_code(spark):
    assert _one(spark, tax_code, ["CA-ON-HST-1", "US-TAX", "US-WA-SALES TAX-1"]) == ["HST", "", "SALES TAX"]


def test_unit_price(spark):
    df = spark.createDataFrame([("-5", "1"), ("10", "0"), ("100.00", "3"), ("", "2"), ("25.00", " 2"),
                                ("10", "abc")], "t string, q string")
    got = [r[0] for r in df.select(unit_price(F.col("t"), F.col("q"))).collect()]
    assert got[0] == 0.0 and got[1] is None and abs(got[2] - 100 / 3) < 1e-12
    assert got[3] == 0.0 and got[4] == 12.5 and got[5] is None


def test_number_text(spark):
    got = _one(spark, number_text, [100 / 3, 12.5, 30.0, 0.1 + 0.2, 1234.5], "double")
    assert got == ["33.333333333333", "12.5", "30", "0.3", "1234.5"]


def test_card_brand(spark):
    values = ["MC", "mastercard", "Visa", "amex", "other", "V", None, " visa"]
    assert _one(spark, card_brand, values) == ["MasterCard", "MasterCard", "Visa", "American Express",
                                               None, None, None, None]
