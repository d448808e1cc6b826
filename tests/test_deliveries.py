"""Delivery checks against an independent plain-Python reading of the same lines."""

import pandas as pd
import pytest

from conftest import data_dir
from delivered import write_store
from gridframe.operators.restatements import TECH_PARAMETER_RESOURCES
from gridframe.plans import deliveries as P
from plain_reading import Reading

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def store(request):
    root = data_dir() / request.param
    lines = pd.read_parquet(root / "csv_lines.parquet")
    fields = pd.read_parquet(root / "package_fields.parquet")
    return str(root), Reading(lines, fields)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_check_header(spark, store):
    root, ref = store
    assert rows(P.check_header(spark, root)) == ref.check_header()


def test_check_cells(spark, store):
    root, ref = store
    assert rows(P.check_cells(spark, root)) == ref.check_cells()


def test_delivery_report(spark, store):
    root, ref = store
    assert rows(P.delivery_report(spark, root)) == ref.report()


def test_quarantine(spark, store):
    root, ref = store
    assert rows(P.quarantine_bad_rows(spark, root)) == ref.quarantine()


def test_read_baseload(spark, store):
    root, ref = store
    assert rows(P.read_baseload_csv(spark, root)) == ref.read_resource("baseload")


def test_read_capfactorvre_narrows_keys(spark, store):
    root, ref = store
    got = rows(P.read_capfactorvre_csv(spark, root))
    assert got == ref.read_resource("capfactorvre", narrow=True)
    assert all(r[3] is None or isinstance(r[3], int) for r in got)


def test_rows_in_force(spark, store):
    root, ref = store
    got = {(a, b, c, d, tuple(e)) for a, b, c, d, e in P.upsert_restated_deliveries(spark, root).collect()}
    assert got == ref.rows_in_force()


def test_validation_report_sums_deliveries(spark, store):
    root, ref = store
    report = ref.report()
    by_file = {}
    for _, _, file_name, _, n_rows, n_bad, _, _ in report:
        f = by_file.setdefault(file_name, [0, 0, 0])
        f[0] += 1
        f[1] += n_rows is None
        f[2] += n_bad or 0
    got = {r.file_name: (r.n_deliveries, r.n_rejected, r.n_bad_rows, r.valid) for r in P.validation_report(spark, root).collect()}
    assert got == {f: (n, rej, bad, rej == 0 and bad == 0) for f, (n, rej, bad) in by_file.items()}


def test_good_plus_quarantined_equal_data_lines(spark, store):
    root, ref = store
    report = {r.delivery_id: r for r in P.delivery_report(spark, root).collect()}
    good = P.open_deliveries(spark, root).accepted.where("not bad").groupBy("delivery_id").count().collect()
    bad = P.quarantine_bad_rows(spark, root).groupBy("delivery_id").count().collect()
    totals = {}
    for r in good + bad:
        totals[r.delivery_id] = totals.get(r.delivery_id, 0) + r["count"]
    for i, r in report.items():
        if r.n_rows is not None:
            assert totals.get(i, 0) == r.n_rows


def test_parameter_sheet_passes_over_bad_lines(spark, scratch):
    layout = {name: f"tech integer, {name} number" for name in TECH_PARAMETER_RESOURCES}
    root = write_store(spark, scratch, layout, (1, 7, "ramprate", 0, 0, ["1,5", "1, 6 ", "?,7", "2", "3,?", "4,"]), (2, 7, "hourstobuy", 0, 0, ["1,2"]))
    found = {(r.tech, r.ramprate, r.hourstobuy) for r in P.tech_parameter_sheet(spark, root).collect()}
    assert found == {(1, 6.0, 2.0), (4, None, None)}


def test_parameter_sheet_passes_over_numbers_beyond_64_bits(spark, scratch):
    layout = {name: f"tech integer, {name} number" for name in TECH_PARAMETER_RESOURCES}
    root = write_store(spark, scratch, layout, (1, 7, "ramprate", 0, 0, ["9223372036854775807,5", "9223372036854775808,6"]))
    assert [(r.tech, r.ramprate) for r in P.tech_parameter_sheet(spark, root).collect()] == [(9223372036854775807, 5.0)]
