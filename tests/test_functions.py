"""Cell typing rules and the placeholder arithmetic on rows built here."""

import pytest
from pyspark.sql import functions as F

from gridframe.functions import cells as C
from gridframe.functions import scalars as S
from gridframe.functions.keys import value_text

# Dirty cells: text -> (value as integer, value as number); None marks an error
# unless the cell is empty, which is a valid null.
DIRTY = [
    ("7", 7, 7.0),
    ("+7", 7, 7.0),
    ("  7 ", 7, 7.0),
    ("", None, None),
    ("7.0", None, 7.0),
    ("7.5", None, 7.5),
    ("1e3", None, 1000.0),
    ("9223372036854775808", None, 9.223372036854776e18),
    ("a", None, None),
    ("1d", None, None),
    ("0x1F", None, None),
    ("1_000", None, None),
    ("NaN", None, None),
    ("INF", None, None),
    ("1e999", None, None),
    (".5", None, 0.5),
    ("-0", 0, -0.0),
]


def test_dirty_cells(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DIRTY], "c string")
    got = df.select(
        "c",
        C.integer_value(F.col("c")).alias("i"),
        C.number_value(F.col("c")).alias("n"),
        C.cell_is_valid(F.col("c"), F.lit("integer"), F.lit(False)).alias("i_ok"),
        C.cell_is_valid(F.col("c"), F.lit("number"), F.lit(False)).alias("n_ok"),
        C.cell_is_valid(F.col("c"), F.lit("number"), F.lit(True)).alias("key_ok"),
    ).collect()
    by_text = {r.c: r for r in got}
    for text, i, n in DIRTY:
        r = by_text[text]
        assert r.i == i, text
        assert r.n == n, text
        assert r.i_ok == (i is not None or text == ""), text
        assert r.n_ok == (n is not None or text == ""), text
    assert by_text["7.5"].key_ok is False
    assert by_text["7.0"].key_ok is True
    assert by_text["9223372036854775808"].key_ok is False


def test_split_cells_quotes_and_line_ends(spark):
    # Lines made up for the test: quoted commas, doubled quotes, a byte-order
    # mark and a carriage return on the header.
    rows = [
        (1, '﻿region,hour,Load\r'),
        (2, '1,"x ""y"", z",  2.5 '),
        (3, ',,'),
        (4, '"a,b",c'),
    ]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = dict(
        df.select("line_no", C.split_cells(C.clean_line(F.col("line"), F.col("line_no"))).alias("c")).collect()
    )
    assert got[1] == ["region", "hour", "Load"]
    assert got[2] == ["1", 'x "y", z', "  2.5 "]
    assert got[3] == ["", "", ""]
    assert got[4] == ["a,b", "c"]


@pytest.mark.parametrize(
    "a,b,expected", [(1, 1, 2), (3, 5, 8), (13, 22, 35), (2, 2, 5), (1, 3, 4), (0, 0, 0), (None, 2, None)]
)
def test_pair_sum(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(S.pair_sum(F.col("a"), F.col("b"))).first()[0] == expected


def test_format_sum(spark):
    df = spark.createDataFrame([(2, 2), (13, 22), (None, 1)], "a long, b long")
    assert [r[0] for r in df.select(S.format_sum(F.col("a"), F.col("b"))).collect()] == [
        "2 + 2 = 5",
        "13 + 22 = 35",
        None,
    ]


@pytest.mark.parametrize(
    "text,value",
    [("2", 2), (" 12 ", 12), ("-3", -3), ("1_000", 1000), (None, 2), ("a", None), ("b", None), ("1__0", None),
     ("_1", None), ("", None), ("99999999999999999999", None)],
)
def test_parse_int_arg(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    v = S.parse_int_arg(F.col("t"))
    r = df.select(v.alias("v"), S.parse_error(F.col("t"), v).alias("e")).first()
    assert r.v == value
    assert r.e == (None if value is not None else "invalid int value")


def test_key_text_of_doubles(spark):
    df = spark.createDataFrame([(7.0,), (2.5,), (8760.0,), (-1.0,)], "x double")
    got = [r[0] for r in df.select(value_text(F.col("x"), df.schema["x"].dataType)).collect()]
    assert got == ["7.0", "2.5", "8760.0", "-1.0"]
