"""The ingestion stream against batch answers: out of order, repeated, stopped and resumed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridframe.plans import deliveries as P
from gridframe.sources.manifest import load_manifest
from gridframe.sources.tables import read_table
from gridframe.streaming import ingest

ROOT = str(data_dir() / "odd")


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_ranges_of_seen_lines():
    rng = np.random.default_rng(1)
    seen, plain = np.empty((0, 2), dtype=np.int64), set()
    for _ in range(200):
        numbers = np.unique(rng.integers(1, 120, rng.integers(1, 9)))
        fresh = ingest.unseen(numbers, seen)
        assert fresh.tolist() == [n not in plain for n in numbers.tolist()]
        if fresh.any():
            seen = ingest.with_seen(numbers[fresh], seen)
            plain |= set(numbers.tolist())
        assert [n for first, last in seen.tolist() for n in range(first, last + 1)] == sorted(plain)
        assert (seen[1:, 0] > seen[:-1, 1] + 1).all()


def test_stream_resumes_out_of_order_and_equals_batch(spark, scratch, monkeypatch):
    lines = read_table(spark, ROOT, "csv_lines")
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    manifest = load_manifest(read_table(spark, ROOT, "package_fields"))
    run = lambda: ingest.start_delivery_stream(spark, f"{landing}/*", manifest, out, checkpoint).awaitTermination()
    # The later lines of every delivery come first, so they wait for their header.
    middle = lines.approxQuantile("line_no", [0.5], 0.0)[0]
    lines.where(F.col("line_no") >= middle).coalesce(1).write.parquet(f"{landing}/a1")
    run()
    assert spark.read.parquet(f"{out}/arrived").agg(F.sum("n_lines")).first()[0] > 0
    # Then come the earlier lines, and one delivery again.  The run stops after it has written.
    lines.where(F.col("line_no") < middle).coalesce(1).write.parquet(f"{landing}/a2")
    first = lines.select(F.min("delivery_id")).first()[0]
    lines.where(F.col("delivery_id") == first).coalesce(1).write.parquet(f"{landing}/a3")
    land = ingest.DeliveryLanding.__call__

    def stops(self, batch, epoch):
        land(self, batch, epoch)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(ingest.DeliveryLanding, "__call__", stops)
    with pytest.raises(Exception, match="stopped by the test"):
        run()
    monkeypatch.setattr(ingest.DeliveryLanding, "__call__", land)
    run()
    run()
    d = P.open_deliveries(spark, ROOT)
    assert rows(ingest.delivery_outcomes(spark, out)) == rows(P.delivery_report(spark, ROOT))
    assert rows(ingest.bad_line_counts(spark, out)) == rows(ingest.line_counts(d.raw, d.arrived, d.accepted))
    assert rows(ingest.package_state(spark, out)) == rows(P.latest_delivery_per_file(spark, ROOT))
    assert rows(ingest.typed_table(spark, out, "baseload")) == rows(P.read_baseload_csv(spark, ROOT))
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("epoch")
    assert rows(quarantined) == rows(P.quarantine_bad_rows(spark, ROOT))
