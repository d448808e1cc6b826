"""Refreshes against full computations, transfer capacity against minimum cuts, and name suggestions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from delivered import write_store
from gridframe.operators import load, network
from gridframe.operators.deliveries import suggest_names
from gridframe.plans import deliveries as P
from gridframe.plans import refresh
from gridframe.sources.manifest import manifest_of

ROOT = str(data_dir() / "odd")


def test_lines_too_short_for_the_typed_filter(spark, scratch):
    layout = {"baseload": "region integer, hour integer, Load number", "loadscalar": "year integer, scalar number", "reservemargin": "region integer, ReserveMargin number"}
    root = write_store(
        spark,
        scratch,
        layout,
        (1, 7, "baseload", 0, 0, ["1,1,5", "1", "1,2,7", "x,3,9"]),
        (2, 7, "loadscalar", 0, 0, ["2030,2", "2031", ""]),
        (3, 7, "reservemargin", 0, 0, ["1,0.5", "2"]),
    )
    assert [tuple(r)[:6] for r in refresh.refresh_after_restatement(spark, root).collect()] == [(7, 1, 2030, 24.0, 14.0, 21.0)]


def test_capacity_equals_the_least_cut(spark):
    rng = random.Random(4)
    links = [(package, a, b, 1.0, 2030, rng.choice([0.0, 1.5, 2.0, 7.25])) for package in range(8) for a in range(1, 7) for b in range(1, 7) if rng.random() < 0.45]
    links += [links[0], (1, 2.5, 3, 1.0, 2030, 9.0), (1, 1, 2, 1.0, 2030, None)]
    table = spark.createDataFrame([(p, float(a), float(b), s, y, w) for p, a, b, s, y, w in links], "package_id long, region double, region1 double, season double, year long, TranLimit double")
    expected = {}
    for package in range(8):
        width = {}
        for p, a, b, _, _, w in links:
            if p == package and a != b and w and a == int(a):
                width[a, b] = max(width.get((a, b), 0), w)
        for a, b in itertools.permutations(range(1, 7), 2):
            rest = [r for r in range(1, 7) if r not in (a, b)]
            sides = ({a, *side} for n in range(5) for side in itertools.combinations(rest, n))
            cut = min(sum(w for (x, y), w in width.items() if x in side and y not in side) for side in sides)
            if cut:
                expected[package, a, b] = cut
    found = {(r.package_id, r.origin, r.destination): r.capacity for r in network.max_transfer_capacity(table).collect()}
    assert found == expected


def test_misspelt_names_find_the_declared_one(spark):
    fields = [("load", "Base.csv", 1, "region", "integer"), ("load", "Base.csv", 2, "hour", "integer"), ("load", "Base.csv", 3, "Load", "number"), ("tech", "Case.csv", 1, "tech", "integer")]
    headers = spark.createDataFrame(
        [(1, "load", ["regoin", "hour ", "Load"]), (2, "load", ["region", "x", "x", "load"]), (3, "tech", ["tech", "extra"]), (4, None, ["a"])],
        "delivery_id long, resource string, header_names array<string>",
    )
    files = spark.createDataFrame([(5, "base.CSV"), (6, "Basee.csv"), (7, "Other.csv"), (8, "Cae.csv"), (9, "Bace.csv")], "delivery_id long, file_name string")
    found = {tuple(r) for r in suggest_names(headers, files, manifest_of(fields)).collect()}
    assert found == {
        (1, "field", "regoin", "region", 2), (1, "field", "hour ", "hour", 0), (2, "field", "x", None, None), (2, "field", "load", "Load", 0),
        (3, "field", "extra", None, None), (5, "file", "base.CSV", "Base.csv", 0), (6, "file", "Basee.csv", "Base.csv", 1),
        (7, "file", "Other.csv", None, None), (8, "file", "Cae.csv", "Case.csv", 1), (9, "file", "Bace.csv", "Base.csv", 1),
    }
    assert P.suggest_names(spark, ROOT).where("edits = 0").count() > 0
