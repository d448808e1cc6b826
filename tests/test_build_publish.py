"""Package build, resume after a stop, CSV and Parquet round trips, all on the
table copy with repeated and dirty rows."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridframe.plans import deliveries as P
from gridframe.sources.tables import read_table

ROOT = str(data_dir() / "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_opened_package_is_registered_by_name(spark):
    assert P.open_package(spark, ROOT).count() == read_table(spark, ROOT, "package_fields").distinct().count()
    expected = P.read_baseload_csv(spark, ROOT).select("region", "hour", "Load")
    assert _rows(spark.sql("SELECT * FROM baseload")) == _rows(expected)
