"""Value histories and index gaps on deliveries worked out by hand, and against plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridframe.plans import deliveries as P
from plain_reading import Reading, typed

DAY = datetime(2026, 3, 1)
FIELDS = [("baseload", "BaseLoad.csv", ["region integer", "hour integer", "Load number"]), ("reservemargin", "Reserve.csv", ["region number", "ReserveMargin number"]), ("uses", "Uses.csv", ["enduse_cat string", "share number"])]


@pytest.fixture()
def store(spark, scratch):
    """Writes deliveries (id, package, file, day sent, day received, lines), made up for a test."""

    def write(*deliveries):
        spark.createDataFrame(
            [(resource, file, i, *field.split()) for resource, file, fields in FIELDS for i, field in enumerate(fields, 1)],
            "resource string, file_name string, position long, field string, field_type string",
        ).write.parquet(f"{scratch}/package_fields.parquet")
        names = {file: ",".join(field.split()[0] for field in fields) for _, file, fields in FIELDS}
        rows = [
            (i, package, n, file, line, DAY + timedelta(sent), DAY + timedelta(received, n))
            for i, package, file, sent, received, lines in deliveries
            for n, line in enumerate([names[file], *lines], 1)
        ]
        schema = "delivery_id long, package_id long, line_no long, file_name string, line string, sent_at timestamp, received_at timestamp"
        lines = spark.createDataFrame(rows, schema)
        lines.union(lines.where("delivery_id = 1")).write.parquet(f"{scratch}/csv_lines.parquet")
        return scratch

    return write


def test_deliveries_that_arrive_at_once(spark, store):
    root = store((1, 7, "BaseLoad.csv", 0, 1, ["1,1,5"]), (2, 7, "BaseLoad.csv", 3, 1, ["1,1,6"]), (3, 7, "BaseLoad.csv", 3, 1, ["1,1,7"]))
    assert [r.value for r in P.value_history(spark, root).collect()] == [7.0]


def test_files_lack_what_others_hold(spark, store):
    root = store(
        (1, 7, "BaseLoad.csv", 0, 1, ["1,1,5", "2,1,5", "3,x,5"]),
        (2, 7, "Reserve.csv", 0, 1, ["2.0,1", "9,1"]),
        (3, 7, "Uses.csv", 0, 1, [" ac ,1", "AC,1", " ,2"]),
        (4, 8, "BaseLoad.csv", 0, 1, ["1,1,5"]),
        (5, 8, "Reserve.csv", 0, 1, ["x,1"]),
    )
    found = {tuple(r) for r in P.index_set_gaps(spark, root).collect()}
    assert found == {(7, "baseload", "region", "9", 1), (7, "reservemargin", "region", "1", 1), (8, "reservemargin", "region", "1", 1)}


def plain_gaps(reading: Reading) -> set:
    in_force = {}
    for i in reading.accepted_ids():
        d = reading.deliveries[i]
        key = (d["package_id"], d["resource"])
        in_force[key] = max(in_force.get(key, (d["sent_at"], i)), (d["sent_at"], i))
    holders, wanting = defaultdict(set), defaultdict(set)
    for (package, resource), (_, i) in in_force.items():
        for at, (field, declared) in enumerate(reading.fields[resource]):
            if field not in ("region", "tech", "year", "season", "hour", "enduse_cat"):
                continue
            wanting[package, field].add(resource)
            for _, _, cells, ragged, bad in reading.problems(i):
                value = None if ragged or bad else typed(cells[at], declared)
                if value is not None:
                    value = str(int(value)) if declared != "string" else value.strip(" ").upper() if field == "enduse_cat" else value
                if value:
                    holders[package, field, value].add(resource)
    return {(p, r, f, v, len(held)) for (p, f, v), held in holders.items() for r in wanting[p, f] - held}


def test_gaps_of_stored_packages(spark):
    root = data_dir() / "odd"
    reading = Reading(pd.read_parquet(root / "csv_lines.parquet"), pd.read_parquet(root / "package_fields.parquet"))
    assert {tuple(r) for r in P.index_set_gaps(spark, str(root)).collect()} == plain_gaps(reading) != set()
