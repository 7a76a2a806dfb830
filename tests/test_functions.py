"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelmart.functions import (
    canonical_name,
    clean_name,
    composite_key,
    diagnostic_key,
    extract_year,
    lineage_id,
    normalize_name,
    parse_decimal,
    round_half_away,
    whole_count,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_published_normalisation_then_repair(spark):
    df = one_col(spark, ["West Bengal", "Goa", "tamil nadu", None, "  Uttar Pradesh ", "ORISSA"])
    got = [r[0] for r in df.select(canonical_name(normalize_name("x"))).collect()]
    assert got == ["west bengal", "oa", "tamilnadu", None, "uttar pradesh", "rissa"]


def test_intended_cleaning_then_repair(spark):
    df = one_col(spark, ["West Bengal", "Goa", "tamil  nadu", None, "Tamil Nadu", "\tGoa\n"])
    got = [r[0] for r in df.select(canonical_name(clean_name("x"))).collect()]
    assert got == ["west bengal", "goa", "tamil nadu", None, "tamilnadu", "goa"]


def test_dadra_rule_in_both_modes(spark):
    df = one_col(spark, ["The Dadra and Nagar Haveli and Daman and Diu"])
    row = df.select(canonical_name(normalize_name("x")), canonical_name(clean_name("x"))).first()
    assert row[0] == row[1] == "dadra and nagar haveli and daman and diu"


def test_backslash_s_run_becomes_space(spark):
    df = one_col(spark, ["a\\sss b", "no backslash"])
    got = [r[0] for r in df.select(normalize_name("x")).collect()]
    assert got == ["a b", "nobackslash"]


def test_extract_year(spark):
    df = one_col(spark, ["FY 2019-2020", "unknown", None, "Financial Year (Apr - Mar), 2019-20"])
    assert [r[0] for r in df.select(extract_year("x")).collect()] == ["2019", "", None, "2019"]


def test_composite_and_lineage_keys(spark):
    df = spark.createDataFrame([("assam", None), (" A ", "B "), (None, None)], "a string, b string")
    rows = df.select(composite_key("a", "b"), lineage_id("a", "b")).collect()
    assert [tuple(r) for r in rows] == [("assam|", "assam|"), ("a |b", " A |B "), ("|", "|")]


def test_diagnostic_key_deletes_first_character_outside_class(spark):
    df = spark.createDataFrame([("West Bengal", "Kolkata")], "a string, b string")
    assert df.select(diagnostic_key("a", "b")).first()[0] == "est bengal|kolkata"


def test_round_half_away_from_zero(spark):
    df = one_col(spark, [1.005, 0.125, -0.125, float("nan"), None], "double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got[:3] == [1.0, 0.13, -0.13]
    assert got[3] != got[3] and got[4] is None


def test_whole_count_rounds_half_to_even(spark):
    df = one_col(spark, [11.505, 0.744, 2.5, 3.5, 1e20, float("nan"), None], "double")
    assert [r[0] for r in df.select(whole_count("x")).collect()] == [12, 1, 2, 4, None, None, None]


@pytest.mark.parametrize("text,expected", [
    (" 12.5 ", 12.5), ("-3e2", -300.0), (".5", 0.5), ("7.", 7.0),
    ("NA", None), ("", None), ("7,5", None), ("45%", None), ("junk", None),
    ("inf", None), ("NaN", None), ("1d", None), ("0x1p3", None), (None, None),
])
def test_parse_decimal_text(spark, text, expected):
    df = one_col(spark, [text])
    assert df.select(parse_decimal("x")).first()[0] == expected


def test_parse_decimal_passes_doubles_through(spark):
    df = one_col(spark, [float("nan"), -1.0, 9999.0], "double")
    got = [r[0] for r in df.select(parse_decimal(F.col("x"), "double")).collect()]
    assert got[0] != got[0] and got[1:] == [-1.0, 9999.0]


def test_rank_by_value_matches_brute_force_on_odd_values(spark):
    from panelmart.operators.topk import rank_rows_by_value

    values = [3.0, 3.0, 1.0, None, None, float("nan"), 0.0, -0.0, -2.5, 1e-300, 2.0 ** 10, 2.0 ** 10 - 1e-9,
              float("inf"), float("-inf"), 9999.0, -1.0, 0.5, 0.5000001]
    rows = [("g1" if i % 3 else "g2", v) for i, v in enumerate(values)] + [("g1", v) for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g, str(r.v), r.rank) for r in rank_rows_by_value(df, ["g"], "v", "rank").collect())

    def key(v):
        if v is None:
            return (2, 0.0)
        if v != v:
            return (0, 0.0)
        return (1, -v)

    expected = []
    for g, v in rows:
        same = [w for h, w in rows if h == g]
        before = sum(1 for w in same if key(w) < key(v))
        expected.append((g, str(v), 1 + before))
    assert got == sorted(expected)


def test_repaired_state_equals_plain_repair(spark):
    from panelmart.functions import repaired_state

    df = one_col(spark, ["West Bengal", "Goa", None, "", "  ", "\\sOrissa", "The Dadra and Nagar Haveli"])
    rows = df.select(canonical_name(normalize_name("x")), repaired_state("x", normalize_name("x"))).collect()
    assert all(a == b for a, b in rows)


def test_null_state_filter_reaches_the_scan(spark, sf001):
    from panelmart import jobs

    text = jobs.disease_by_state_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(State)" in text


@pytest.mark.parametrize("cleaned", [normalize_name, clean_name])
def test_a_missing_name_is_found_without_cleaning_it(spark, cleaned):
    found = spark.createDataFrame([("Goa",), (None,)], "raw string").select(cleaned("raw").alias("name")).where("name is not null")
    condition = found._jdf.queryExecution().optimizedPlan().toString().split("Filter ")[1].split("\n")[0]
    assert condition.startswith("isnotnull(raw#") and "regexp_replace" not in condition
    assert found.count() == 1


def test_names_that_need_little_cleaning_come_out_like_all_others(spark):
    raw = ["Goa", "goa", "1 Goa", "West  Bengal", " West Bengal ", "Goa\n", "A", "", "G\\s\\sx", "Öland", "a" * 50_000 + " b" * 50_000]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i int, raw string").select(
        "i", normalize_name("raw"), clean_name("raw")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in rows[:-1]] == [
        ("oa", "goa"), ("goa", "goa"), ("1goa", "1 goa"), ("est  bengal", "west bengal"), ("est bengal", "west bengal"), ("oa\n", "goa"),
        ("", "a"), ("", ""), (" \\sx", "gssx"), ("land", "land")]
    assert rows[-1][2] == raw[-1]
