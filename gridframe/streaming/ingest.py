"""Structured Streaming ingestion of delivered CSV lines.

Lines land in a folder as Parquet files (the ``csv_lines`` layout) and are read as a file stream.
Spark's state store keeps, for each delivery, its header line, the numbers of the lines seen so far
(as ranges, so a whole file takes one) and any lines that came before the header.  Every line thus
passes on once, together with its header, whatever the order of arrival and however often a
delivery is loaded.  No batch reads lines of earlier batches.

Each batch appends to the tables under the output folder: good rows to the typed table of their
resource, bad lines to the quarantine, and counts that readers add up.  All that a batch writes lies
in partitions of its own, which a batch that runs again after a failure replaces.  Only the
delivery in force per package and file is kept as a state to update: a batch reads the entries it
changes, and readers take the latest.

A delivery's lines of one batch are handled in one task, a few at a time; files per batch are
limited by ``max_files_per_trigger``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridframe.operators import validation as V
from gridframe.plans.concurrent import run_all
from gridframe.sources import deliveries as lines_source
from gridframe.sources.manifest import Manifest

CSV_LINES_SCHEMA = (
    "delivery_id bigint, package_id bigint, file_name string, sent_at timestamp, "
    "received_at timestamp, line_no bigint, line string"
)
WINDOW = "1 hour"

# What a row that leaves the state says: a delivery was seen for the first time; its header line
# (with every batch that has lines of it); a line whose header is known; one that must wait for it;
# and one that has waited.
NEW, HEADER, READY, WAITS, RELEASED = "new", "header", "ready", "waits", "released"

# State lies on disk, in files that are not larger than what they hold.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _put(df: DataFrame, path: str, epoch: int) -> None:
    """Write ``df`` as partition epoch=<epoch> of ``path``, replacing only it."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def unseen(numbers: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which line numbers lie in none of the ranges (first, last), which are in order."""
    at = np.searchsorted(ranges[:, 0], numbers, side="right") - 1
    return (at < 0) | (numbers > ranges[at, 1]) if len(ranges) else np.ones(len(numbers), dtype=bool)


def with_seen(numbers: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """The ranges with more numbers in them; ranges that touch become one."""
    every = np.vstack([ranges, np.column_stack([numbers, numbers])])
    every = every[np.argsort(every[:, 0], kind="stable")]
    starts = np.flatnonzero(np.diff(every[:, 0], prepend=every[0, 0] - 2) > np.append(1, every[:-1, 1] - every[:-1, 0] + 1))
    return np.column_stack([every[starts, 0], every[np.append(starts[1:], len(every)) - 1, 1]])


def track_delivery(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on each line of a delivery once, as soon as its header line is known."""
    if state.exists:
        seen, header, waiting = map(pickle.loads, state.get)
    else:
        seen, header, waiting = np.empty((0, 2), dtype=np.int64), None, []
    is_new, header_sent = not state.exists, False
    for frame in frames:
        frame = frame.drop_duplicates("line_no")
        frame = frame[unseen(frame["line_no"].to_numpy(), seen)]
        if frame.empty:
            continue
        seen = with_seen(frame["line_no"].to_numpy(), seen)
        if is_new:
            yield frame[:1].assign(kind=NEW)
            is_new = False
        first = frame["line_no"] == 1
        if first.any():
            header = frame[first]
        lines = frame[~first]
        if header is None:
            waiting.append(lines)
            yield lines.assign(kind=WAITS)
            continue
        if not header_sent:
            yield header.assign(kind=HEADER)
            header_sent = True
        for held in waiting:
            yield held.assign(kind=RELEASED)
        waiting = []
        yield lines.assign(kind=READY)
    state.update(tuple(map(pickle.dumps, (seen, header, waiting))))


def window_start(received_at) -> F.Column:
    """Start of the tumbling UTC hour of a receipt time."""
    return F.window(received_at, WINDOW).start


def delivery_window_counts(csv_lines: DataFrame, headers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Data lines and bad lines per (delivery_id, file_name, hour of receipt).

    All lines of a rejected delivery are bad.  ``accepted`` holds the checked lines of the others.
    """
    lines = csv_lines.where("line_no > 1").select("delivery_id", "file_name", "received_at", "line_no").distinct()
    bad_cells = accepted.where("bad").select("delivery_id", "line_no", F.lit(True).alias("_bad"))
    passed = headers.where("accepted").select("delivery_id", F.lit(True).alias("_passed"))
    flagged = lines.join(bad_cells, ["delivery_id", "line_no"], "left").join(passed, "delivery_id", "left")
    return flagged.groupBy("delivery_id", "file_name", window_start(F.col("received_at")).alias("window_start")).agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("_bad").isNotNull() | F.col("_passed").isNull()).alias("n_bad")
    )


def line_counts(csv_lines: DataFrame, headers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Data lines and bad lines per (file_name, hour of receipt)."""
    return _window_totals(delivery_window_counts(csv_lines, headers, accepted))


def _window_totals(per_delivery: DataFrame) -> DataFrame:
    return per_delivery.groupBy("file_name", "window_start").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.sum("n_bad").cast("bigint").alias("n_bad")
    )


class DeliveryLanding:
    """``foreachBatch`` handler that appends what a batch brings to the tables."""

    def __init__(self, manifest: Manifest, out: str):
        self.manifest = manifest
        self.out = out

    def path(self, *name: str) -> str:
        return _join(self.out, *name)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            self._land(batch, epoch)
        finally:
            batch.unpersist()

    def _land(self, batch: DataFrame, epoch: int) -> None:
        kind = F.col("kind")
        headers = lines_source.delivery_headers(batch.where(kind == HEADER), self.manifest)
        new = lines_source.delivery_headers(batch.where(kind == NEW).withColumn("line", F.lit(None).cast("string")), self.manifest)
        new = new.select("delivery_id", "package_id", "file_name", "sent_at", "resource")
        arrived = batch.where(kind.isin(READY, WAITS)).groupBy("delivery_id", "file_name", window_start(F.col("received_at")).alias("window_start"))
        accepted = headers.where("accepted")
        ready = batch.where(kind.isin(READY, RELEASED))
        checked = lines_source.checked_lines(ready, accepted, self.manifest).join(
            ready.select("delivery_id", "line_no", window_start(F.col("received_at")).alias("window_start")), ["delivery_id", "line_no"]
        )
        checked = checked.persist()
        try:
            checks = checked.groupBy("delivery_id", "window_start").agg(
                F.count("*").alias("n_rows"), F.count_if("bad").alias("n_bad_rows"), F.sum("n_bad_cells").alias("n_bad_cells")
            )
            tables = {
                "deliveries": new,
                "headers": headers.select("delivery_id", "accepted"),
                "arrived": arrived.agg(F.count("*").alias("n_lines")),
                "checks": checks,
                "quarantine": V.quarantine(checked),
                "package_state": self._package_state(new, epoch),
            }
            for row in accepted.select("resource").distinct().collect():  # at most the manifest's resources
                tables[f"tables/{row.resource}"] = V.read_resource(checked, self.manifest[row.resource])
            run_all(lambda name=name, table=table: _put(table, self.path(name), epoch) for name, table in tables.items())
        finally:
            checked.unpersist()

    def _package_state(self, new: DataFrame, epoch: int) -> DataFrame:
        """The entries that new deliveries change: the delivery in force, and how many it superseded."""
        key = ["package_id", "file_name"]
        entries = new.select(*key, F.struct("sent_at", "delivery_id").alias("current"), F.lit(1).cast("bigint").alias("n_deliveries"))
        if epoch and _exists(new.sparkSession, self.path("package_state")):
            before = new.sparkSession.read.parquet(self.path("package_state")).where(F.col("epoch") < epoch)
            entries = entries.unionByName(_latest(before, key).join(new.select(*key).distinct(), key, "left_semi"))
        return entries.groupBy(*key).agg(F.max("current").alias("current"), F.sum("n_deliveries").alias("n_deliveries"))


def start_delivery_stream(
    spark: SparkSession,
    landing: str,
    manifest: Manifest,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the ingestion stream over every file now in ``landing`` and stop
    when they are all processed (``availableNow``); restarting with the same
    ``checkpoint`` resumes after the last committed batch.

    The state is spread over ``partitions`` (the session's shuffle partitions
    unless given), a number that stays with the checkpoint."""
    lines = (
        spark.readStream.schema(CSV_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    once = lines.groupBy("delivery_id").applyInPandasWithState(
        track_delivery,
        f"{CSV_LINES_SCHEMA}, kind string",
        "seen binary, header binary, waiting binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    settings = STATE_SETTINGS | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return (
            once.writeStream.foreachBatch(DeliveryLanding(manifest, out))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _latest(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Entries of the latest batch that wrote each key."""
    last = entries.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
    return entries.join(last, [*keys, "epoch"], "left_semi").drop("epoch")


def delivery_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Current outcome of every delivery seen by the stream."""
    read = lambda name: spark.read.parquet(_join(out, name))
    accepted = read("headers").where("accepted").select("delivery_id", "accepted").distinct()
    counts = ["n_rows", "n_bad_rows", "n_bad_cells"]
    checks = read("checks").groupBy("delivery_id").agg(*[F.sum(name).alias(name) for name in counts])
    known = read("deliveries").join(accepted, "delivery_id", "left").join(checks, "delivery_id", "left")
    counted = {name: F.when(F.col("accepted"), F.coalesce(name, F.lit(0))) for name in counts}
    valid = F.coalesce(F.col("accepted") & (F.col("n_bad_rows") == 0), F.lit(False))
    return known.withColumns(counted).withColumn("valid", valid).select(*V.REPORT_COLUMNS)


def typed_table(spark: SparkSession, out: str, resource: str) -> DataFrame:
    """Good rows of one resource's accepted deliveries, as far as they have arrived."""
    return spark.read.parquet(_join(out, "tables", resource)).drop("epoch")


def bad_line_counts(spark: SparkSession, out: str) -> DataFrame:
    """Data lines and bad lines per file name and hour of receipt; all lines of a rejected delivery are bad."""
    read = lambda name: spark.read.parquet(_join(out, name))
    key = ["delivery_id", "window_start"]
    arrived = read("arrived").groupBy(*key, "file_name").agg(F.sum("n_lines").alias("n_lines"))
    checks = read("checks").groupBy(*key).agg(F.sum("n_bad_rows").alias("n_bad"))
    accepted = read("headers").where("accepted").select("delivery_id", "accepted").distinct()
    bad = F.when(F.col("accepted"), F.coalesce("n_bad", F.lit(0))).otherwise(F.col("n_lines"))
    return _window_totals(arrived.join(checks, key, "left").join(accepted, "delivery_id", "left").withColumn("n_bad", bad))


def package_state(spark: SparkSession, out: str) -> DataFrame:
    """The delivery in force per package and file, as last updated."""
    return _latest(spark.read.parquet(_join(out, "package_state")), ["package_id", "file_name"]).select(
        "package_id",
        "file_name",
        F.col("current.delivery_id").alias("current_delivery_id"),
        F.col("current.sent_at").alias("current_sent_at"),
        (F.col("n_deliveries") - 1).alias("n_superseded"),
    )
