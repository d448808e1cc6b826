"""Exact copies of texts, found by a stream that remembers every digest it has seen.

Documents land in a folder with the SHA-256 digest of their text, in which A-Z are lower-cased.
A structured stream reads what has landed and keeps one state entry per digest, on disk (RocksDB)
and without expiry: the number of texts, the largest ``doc_id`` among them, and the row where
that document's text lies.  Spark combines equal digests before they reach the state, so copies
of one text never meet in one task.  Wherever a digest was seen more than once, the bytes of each
text are compared with those of the text that stays; a text that differs is no copy and stays too.

Defined cases: null texts count as empty, and empty texts are copies of each other.  Of several
rows with the largest id, one stays; null ids count as smallest.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gridframe.llm.common import documents, staged
from gridframe.session import fresh_work_dir

# State lies on disk, in files that are not larger than what they hold.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A group with more texts than this is compared in several tasks.
TEXTS_PER_TASK = 20_000

# Up to so many digests with copies (about 25 MB) are sent to all executors, which spares a shuffle
# of the texts; more are joined by a shuffle.
BROADCAST_DIGESTS = 250_000


@F.pandas_udf(BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    return pd.Series([hashlib.sha256((text or "").encode("utf-8", "surrogatepass").lower()).digest() for text in texts], dtype=object)


def same_text(a: Column, b: Column) -> Column:
    """Equality of two texts but for the case of A-Z."""
    fold = lambda text: F.translate(text, CAPITALS, SMALL)
    return (a == b) | ((F.octet_length(a) == F.octet_length(b)) & (fold(a) == fold(b)))


def remember_digests(spark: SparkSession, landed: str, state: str, found: str) -> None:
    """Bring the state up to date with the files in ``landed``; changed entries go to ``found``.

    ``landed`` holds ``digest``, ``row`` and ``doc`` with its ``doc_id``.  The stream resumes from ``state``, so a
    later call reads only files that arrived since, and an interrupted one loses nothing.
    """
    entries = (
        spark.readStream.schema(spark.read.parquet(landed).schema)
        .parquet(landed)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.max(F.struct(F.col("doc.doc_id").alias("id"), "row")).alias("stays"))
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            entries.writeStream.outputMode("update")
            .option("checkpointLocation", state)
            .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(found))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def latest_entries(spark: SparkSession, found: str, id_type: str) -> DataFrame:
    """The last state of every digest: counts and ids only grow, so the largest are the last."""
    entries = spark.read.schema(f"digest binary, n long, stays struct<id: {id_type}, row: long>").parquet(found)
    return entries.groupBy("digest").agg(F.max("n").alias("n"), F.max("stays").alias("stays"))


def group_copies(docs: DataFrame, keep: list[str], into: str = "copies", digest=text_digest) -> DataFrame:
    """The columns ``keep`` of every document and a struct column ``into`` with its group.

    The struct has ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "exact-copies")
    landing, state, found = (f"{work}/{part}" for part in ("landed", "state", "found"))
    landed = docs.select(
        F.struct(*dict.fromkeys([*keep, "doc_id", "text"])).alias("doc"),
        digest(F.col("text")).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    landed.write.parquet(landing)
    remember_digests(spark, landing, state, found)
    rows = spark.read.schema(landed.schema).parquet(landing)
    repeated = staged(
        latest_entries(spark, found, docs.schema["doc_id"].dataType.simpleString()).where("n > 1"), "repeated-digests"
    )
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)

    texts = (
        rows.select("digest", "row", F.coalesce("doc.text", F.lit("")).alias("text"))
        .join(repeated, "digest")
        .withColumn("parts", F.expr(f"1 + n div {TEXTS_PER_TASK}"))
    )
    staying = texts.where(F.col("row") == F.col("stays.row")).select(
        "digest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("text").alias("kept_text")
    )
    differing = staged(
        texts.withColumn("part", F.col("row") % F.col("parts"))
        .join(staying, ["digest", "part"])
        .where(~same_text(F.col("text"), F.col("kept_text")))
        .select("row", F.lit(True).alias("differs")),
        "differing-texts",
    )
    copied = F.col("n").isNotNull() & F.col("differs").isNull()
    return (
        rows.join(repeated, "digest", "left")
        .join(differing, "row", "left")
        .select(
            *[F.col(f"doc.{name}") for name in keep],
            F.struct(
                F.when(copied, F.col("stays.id")).otherwise(F.col("doc.doc_id")).alias("keep_id"),
                F.when(copied, F.col("n")).otherwise(F.lit(1)).cast("long").alias("group_size"),
                (~copied | (F.col("row") == F.col("stays.row"))).alias("kept"),
                F.lower(F.hex("digest")).alias("digest"),
            ).alias(into),
        )
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every stored document, which copy of its text stays."""
    found = group_copies(documents(spark, root), ["doc_id"])
    return found.select(
        "doc_id", "copies.keep_id", "copies.group_size", "copies.kept", F.col("copies.digest").alias("text_sha256")
    )
