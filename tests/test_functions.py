import pytest

from starforge.functions.scalars import csv_fields, csv_open_quote, csv_tokens, lenient_int, presence_count

LENIENT_CASES = [
    ("72.5", 72), ("-1.9", -1), (" 7 ", 7), ("+4", 4), (".5", 0), ("5.", 5), ("NA", None), ("NaN", None),
    ("1e2", None), ("7d", None), ("", None), ("3000000000", None), ("-.5", 0), ("2147483647.99", 2147483647),
    ("-2147483648", -2147483648), ("-2147483649", None), ("0007", 7), (None, None), ("24.0", 24), ("-1", -1),
]


def test_lenient_int_matches_non_ansi_cast(spark):
    df = spark.createDataFrame([(v,) for v, _ in LENIENT_CASES], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [want for _, want in LENIENT_CASES]


def test_lenient_int_accepts_numbers(spark):
    df = spark.createDataFrame([(62.5,), (None,), (-3.99,)], "v double")
    assert [r[0] for r in df.select(lenient_int("v")).collect()] == [62, None, -3]


CSV_CASES = [
    ("a,b,c", ["a", "b", "c"], False),
    ('"x ""y"", z",2,', ['x "y", z', "2", None], False),
    ("a,,", ["a", None, None], False),
    (",a", [None, "a"], False),
    ('"open, quote', ["open, quote"], True),
    ('1,"ab"""', ["1", 'ab"'], False),
    ('"a,b",c,"d"', ["a,b", "c", "d"], False),
]


@pytest.mark.parametrize("line,fields,open_quote", CSV_CASES)
def test_csv_split(spark, line, fields, open_quote):
    row = spark.createDataFrame([(line,)], "l string").select(
        csv_fields("l").alias("f"), csv_open_quote(csv_tokens("l")).alias("o")
    ).first()
    assert row.f == fields
    assert row.o == open_quote


def test_csv_split_long_quoted_field(spark):
    # the quoted alternative must not recurse per character on long fields
    long_text = "x" * 50000
    line = f'1,"{long_text}, ""q""",3'
    row = spark.createDataFrame([(line,)], "l string").select(csv_fields("l").alias("f")).first()
    assert row.f == ["1", long_text + ', "q"', "3"]


def test_presence_count_is_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("Gold",), ("NA",), (None,), ("na",), (" Silver",), ("",)], "m string")
    assert [r[0] for r in df.select(presence_count("m")).collect()] == [1, 0, 0, 1, 1, 1]
