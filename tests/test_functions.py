"""Hand-built cases for the column functions, odd inputs included."""

import datetime

import pytest

from snapmart import functions as sf


def run(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_unicode_trim(spark):
    # A made-up value padded with a no-break space and an ideographic space.
    assert run(spark, sf.unicode_trim, [" x ", " a b　", "\t\n", None]) == ["x", "a b", "", None]


def test_visible_texts_are_not_searched_for_whitespace(spark):
    # Made-up values whose ends are visible, blank or outside ASCII.
    values = ["x", "a b", "~", "Ćo", "oÇ", "x\u00a0", "\u3000x", "\x1cx", "x\x7f", " ", "", None]
    assert run(spark, sf.unicode_trim, values) == ["x", "a b", "~", "Ćo", "oÇ", "x", "x", "x", "x\x7f", "", "", None]
    plan = spark.createDataFrame([("x",)], "v string").select(sf.unicode_trim("v"))._jdf.queryExecution().toString()
    assert "CASE WHEN" in plan


def test_clean_name(spark):
    assert run(spark, sf.clean_name, ["10 A. Novak", "Ann 2 Lee", "123", "Š. Ćoøst", None]) == \
        ["A. Novak", "Ann", None, "Š. Ćoøst", None]


def test_repair_logo_url(spark):
    base = "https://media.fieldstat.test/teams/5/"
    assert run(spark, sf.repair_logo_url, [base + "light_30.png", base + "30.png", "x", None]) == \
        [base + "30.png", base + "30.png", "x", None]


def test_parse_money(spark):
    assert run(spark, sf.parse_money, ["€1.5M", "€4.1M", "€500K", "€500", "€0", "€5k", "", None]) == \
        [1500000.0, 4099999.9999999995, 500000.0, 500.0, 0.0, None, None, None]


def test_split_work_rate(spark):
    df = spark.createDataFrame([("High/ Low",), ("High/Low",), ("N/A/ N/A",), (None,)], "v string")
    a, d = sf.split_work_rate("v")
    assert [tuple(r) for r in df.select(a, d).collect()] == \
        [("High", "Low"), ("High/Low", None), (None, None), (None, None)]


def test_body_type_and_range(spark):
    df = spark.createDataFrame([("Normal (170-185)",), ("Stocky (185+)",), ("Lean (170-)",),
                                ("Unique",), (None,)], "v string")
    rng = sf.height_range("v")
    lo, up = sf.range_bounds(rng)
    got = [tuple(r) for r in df.select(sf.body_label("v"), sf.body_type_label("v"), rng, lo, up).collect()]
    assert got == [("Normal ", "Normal", "170-185", 170, 185), ("Stocky ", "Stocky", "185+", 185, None),
                   ("Lean ", "Lean", "170-", None, 170), ("Unique", "Unique", None, None, None),
                   (None, None, None, None, None)]


def test_tags(spark):
    assert run(spark, sf.text_after_tag, ['<span class="pos">ST', "<b>ST</b>", "ST", None]) == \
        ["ST", "", None, None]
    assert run(spark, sf.text_between_tags, ['<a href="/t/1">South FC</a>', "South FC", None]) == \
        ["South FC", None, None]


def test_dates_and_years(spark):
    d = datetime.date(2004, 7, 1)
    assert run(spark, sf.parse_joined_date, ["Jul 1, 2004", "2004-07-01", "July 1, 2004", "01/07/2004",
                                             "JUL 1, 2004", "Feb 30, 2004", "soon", None]) == \
        [d, d, None, None, None, None, None, None]
    assert run(spark, sf.contract_year, ["2024", "Jun 30, 2022", "none", None]) == [2024, 2022, None, None]


def test_units(spark):
    assert run(spark, sf.height_to_cm, ["180cm", "180 cm", "6'2", "5'9", "6'2\"", "6'", "1.8m", None]) == \
        [180, 180, 187, 175, 187, 182, None, None]
    assert run(spark, sf.weight_to_kg, ["70kg", "154lbs", "11st", None]) == [70, 69, None, None]


def test_flags_and_jersey(spark):
    assert run(spark, sf.yes_no_to_bool, ["Yes", "No", "", "maybe", "no", None]) == \
        [True, False, False, True, True, True]
    assert run(spark, sf.jersey_to_int, ["7", "7.0", "x", "-", "7.5", "", None]) == \
        [7, 7, None, None, None, None, None]


@pytest.mark.parametrize("token", ["N/A", "n/a", "NA", "<NA>", "#N/A", "NULL", "null", "NaN", "nan", "None", ""])
def test_missing_tokens(spark, token):
    assert run(spark, sf.null_if_token, [token, "Null", " NA"]) == [None, "Null", " NA"]


def test_strict_yes_no(spark):
    assert run(spark, lambda c: sf.yes_no_to_bool(c, strict=True), ["Yes", "No", "", "maybe", None]) == \
        [True, False, None, None, None]


def test_measures_too_large_for_an_int_are_null(spark):
    from snapmart import functions as sf
    row = spark.createDataFrame([("99999999'1", "999999999999lbs")], "h string, w string")
    assert tuple(row.select(sf.height_to_cm("h"), sf.weight_to_kg("w")).first()) == (None, None)
