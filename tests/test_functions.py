"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from issuer_registry.functions import numbers, text, vocab
from issuer_registry.functions.similarity import indel_ratio, lcs_length


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_matches_python(spark):
    values = ["PT. abc-def TBK", "o'neil", "  ÉCOLE élan ", "x1y", "", None, "ünïcode ÄB"]
    got = one_col(spark, values, text.title_case)
    assert got == [None if v is None else v.title() for v in values]


def test_title_case_is_idempotent(spark):
    values = ["ab cd", "AB-CD", "a.b.c"]
    once = one_col(spark, values, text.title_case)
    assert one_col(spark, once, text.title_case) == once


def test_match_key_ignores_case_and_punctuation(spark):
    got = one_col(spark, ["PT. Maju, Jaya Tbk", "maju jaya", "JAYA MAJU (PERSERO)", None, "PT TBK"], text.match_key)
    assert got == ["jaya maju", "jaya maju", "jaya maju", "", ""]


def test_strip_former_names(spark):
    got = one_col(spark, ["PT Baru (d/h PT Lama) Tbk", "PT A (Sebelumnya B)", "PT C (Persero)", "X (dh Y)  Z"],
                  text.strip_former_names)
    assert got == ["PT Baru Tbk", "PT A", "PT C (Persero)", "X Z"]


def test_company_case_and_suffix(spark):
    got = one_col(spark, ["PT MAJU JAYA TBK.", "pt. kecil tbk", "PT Sudah Baik Tbk", "PT A Tbk Tbk."],
                  lambda c: text.company_suffix(text.company_case(c)))
    # The pattern \bPt\.?\b cannot take a dot that a space follows, so "Pt." keeps its dot.
    assert got == ["PT Maju Jaya Tbk", "PT. Kecil Tbk", "PT Sudah Baik Tbk", "PT A Tbk"]


@pytest.mark.parametrize(
    "raw,expected",
    [("1.234,56", 1234.56), ("1,234.56", 1.23456), ("293,937,648.36", None), ("8.578", 8578.0), ("12,5", 12.5), ("-", None), ("7", 7.0),
     ("1.5", 1.5), (None, None)],
)
def test_locale_numbers(spark, raw, expected):
    assert one_col(spark, [raw], numbers.parse_locale_number) == [expected]


def test_stake_rounding_and_unreadable(spark):
    got = one_col(spark, ["12.5%", "0.123456785", "n/a", "NaN", "", None, "1e1"], numbers.parse_stake)
    assert got == [0.125, 0.00123457, None, None, None, None, 0.1]


def test_percent_to_fraction_rounds_half_up(spark):
    df = spark.createDataFrame([(65.6444,), (0.000005,), (None,)], "v double")
    got = [r[0] for r in df.select(numbers.percent_to_fraction("v")).collect()]
    assert got == [0.65644, 0.0, None]


def test_plain_decimal(spark):
    df = spark.createDataFrame([(0.000043,), (0.00000001,), (0.00001234567,)], "v double")
    got = [r[0] for r in df.select(numbers.plain_decimal("v")).collect()]
    assert got == ["0.000043", "0.00000001", "0.00001235"]


def test_positions_and_sub_sector(spark):
    df = spark.createDataFrame([("Direktur Utama",), ("",), ("Chief",), ("Banks",), ("banks",)], "v string")
    got = df.select(vocab.director_position("v"), vocab.sub_sector_id("v")).collect()
    assert [tuple(r) for r in got] == [("President Director", None), ("Director", None), ("Chief", None),
                                       ("Banks", 19), ("banks", None)]


def brute_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("a,b", [("abc", "abc"), ("kitten", "sitting"), ("", "x"), ("aaaa", "aa"), ("pt maju", "maju pt"),
                                  ("ünï", "uni")])
def test_lcs_against_dynamic_programming(a, b):
    assert lcs_length(a, b) == brute_lcs(a, b)
    total = len(a) + len(b)
    assert indel_ratio(a, b) == (100.0 if total == 0 else 200.0 * brute_lcs(a, b) / total)


def test_share_amounts_of_any_size(spark):
    texts = ["1" * 30, "0.00000000000000125", "1,234.5", "1e3", "NaN", "Infinity", "12d", "", "1 2", None]
    assert one_col(spark, texts, numbers.parse_share_amount) == [float("1" * 30), 1.25e-15, 1234.5, 1000.0, None, None, None, None, None, None]
