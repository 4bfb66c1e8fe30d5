
from stowage.functions.text import matches, reformat_date, regex_groups, strip, tokenize, valid_iso_month, whole_number


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_removes_tabs_controls_and_spaces(spark):
    # Made-up padded text with control characters.
    assert one(spark, "\t \x00 a b \n\x1f", strip("s")) == "a b"
    assert one(spark, "   ", strip("s")) == ""
    assert one(spark, None, strip("s")) is None
    assert one(spark, "a \u0085", strip("s")) == "a \u0085" and one(spark, "a \u2028", strip("s")) == "a \u2028"
    assert one(spark, " x ", strip("s")) == " x "


def test_matches_is_whole_string(spark):
    assert one(spark, "Normal", matches("s", "Norm")) is False
    assert one(spark, "Normal", matches("s", "Norm.*")) is True
    assert one(spark, "Normal\n", matches("s", "Normal")) is False
    assert one(spark, None, matches("s", ".*")) is None


def test_regex_groups_one_match(spark):
    g = one(spark, "a=1;b=22", regex_groups("s", r"a=(\d+);b=(\d+)", ["x", "y"]))
    assert (g["x"], g["y"]) == ("1", "22")
    assert one(spark, "zz a=1;b=2", regex_groups("s", r"a=(\d+);b=(\d+)", ["x", "y"])) is None
    g = one(spark, "k", regex_groups("s", r"(k)(m)?", ["a", "b"]))
    assert (g["a"], g["b"]) == ("k", "")
    g = one(spark, "a\u0001=b\u0001", regex_groups("s", r"(.+)=(.+)", ["a", "b"]))
    assert (g["a"], g["b"]) == ("a\u0001", "b\u0001")


def test_tokenize_drops_empty_pieces(spark):
    text = 'Refund  (late)*, "card"\tfee'
    assert one(spark, text, tokenize("s")) == ["Refund", "late", "card", "fee"]
    assert one(spark, None, tokenize("s")) is None
    assert one(spark, ' ,, ', tokenize("s")) == []


def test_dates(spark):
    assert one(spark, "1/5/2020", reformat_date("s", "M/d/yyyy", "yyyy-MM-dd")) == "2020-01-05"
    assert one(spark, "01/05/2020", reformat_date("s", "M/d/yyyy", "yyyy-MM-dd")) == "2020-01-05"
    assert one(spark, "02/30/2019", reformat_date("s", "M/d/yyyy", "yyyy-MM-dd")) is None
    assert one(spark, " 2018-03-01", valid_iso_month("s")) == "2018-03"
    assert one(spark, "2018-02-30", valid_iso_month("s")) is None
    assert one(spark, "2018-3-01", valid_iso_month("s")) is None


def test_whole_number(spark):
    assert one(spark, " 42 ", whole_number("s")) == 42
    assert one(spark, "NA", whole_number("s")) is None
    assert one(spark, "", whole_number("s")) is None
    assert one(spark, "4.5", whole_number("s")) is None
    assert one(spark, "-3", whole_number("s")) == -3
