"""Lines that many documents share, kept in one document only.

A line is known by a digest of its text without outer white space, in which A-Z are lower-cased.
Documents come in batches.  The digests met so far lie in sorted runs that share no digest.  A
batch's digests are merge-joined with the runs: those that no run holds become a new run, with the
number of documents and the largest ``doc_id`` that hold them, and the others are set aside with
the same figures.  Whenever ``FANOUT`` runs of one level have gathered, they become one run of the
next level, so a batch meets few runs however many came before.

In the end, the lines that enough documents hold leave all of them but the one with the largest
id.  Everything is built-in column functions, and a line that a third of all documents hold is
counted before it is shuffled.

Defined cases: a null or empty text is one empty line, and short lines always stay.  Repeated rows
of one ``doc_id`` count as one document, and so do all rows without an id, which come before any
other.  Lines of any number and length are handled.  An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents, staged
from gridframe.session import fresh_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BATCHES = 4
FANOUT = 2


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def small_letters(text: Column) -> Column:
    """A-Z lower-cased; the quick way is right where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def line_digests(docs: DataFrame, min_length: int) -> DataFrame:
    """One row per line of at least ``min_length`` characters: its document, place (from 0) and digest."""
    lines = docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("line", "content"))
    return (
        lines.withColumn("content", F.btrim("content", F.lit(WHITE_SPACE)))
        .where(F.char_length("content") >= min_length)
        .select("doc_id", "line", F.unhex(F.md5(small_letters(F.col("content")))).alias("digest"))
    )


@dataclass
class LineRuns:
    """Digests met so far: sorted runs by level, and the figures of digests that were met again.

    All lie in one table, partitioned by run.  The run of a batch also holds, in a partition of its
    own, what the batch's documents say about digests of earlier runs.
    """

    folder: str
    id_type: str
    levels: dict[int, list[int]] = field(default_factory=dict)
    batches: list[int] = field(default_factory=list)
    written: int = 0

    def read(self, spark: SparkSession, runs: list[int], met: bool) -> DataFrame:
        schema = f"digest binary, n_docs long, last_doc {self.id_type}, run int, met boolean"
        entries = spark.read.schema(schema).parquet(self.folder) if runs else spark.createDataFrame([], schema)
        return entries.where(F.col("run").isin(runs) & (F.col("met") == met)).drop("run", "met")

    def write(self, entries: DataFrame) -> int:
        self.written += 1
        entries.sortWithinPartitions("met", "digest").write.partitionBy("met").parquet(f"{self.folder}/run={self.written}")
        return self.written

    def runs(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, [run for level in self.levels.values() for run in level], met=False)

    def add_batch(self, digests: DataFrame) -> None:
        """Take in a batch of (doc_id, digest) rows whose documents are in no other batch."""
        spark = digests.sparkSession
        counted = digests.distinct().groupBy("digest").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        earlier = self.runs(spark).select("digest", F.lit(True).alias("met")).hint("merge")
        run = self.write(counted.join(earlier, "digest", "left").withColumn("met", F.col("met").isNotNull()))
        self.levels.setdefault(0, []).append(run)
        self.batches.append(run)
        self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge runs, level by level, where ``FANOUT`` have gathered."""
        level = 0
        while len(self.levels.get(level, [])) >= FANOUT:
            runs = self.read(spark, self.levels.pop(level), met=False)
            run = self.write(runs.repartition("digest").withColumn("met", F.lit(False)))
            level += 1
            self.levels.setdefault(level, []).append(run)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Every digest with the number of documents that hold it and the largest id among them."""
        entries = self.runs(spark).unionByName(self.read(spark, self.batches, met=True))
        return entries.groupBy("digest").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def without_lines(lines: Column, places: Column) -> Column:
    """``lines`` joined again, without those at the ascending ``places`` (from 0)."""
    ends = F.concat(places, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
    stretches = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))
    return F.array_join(F.flatten(stretches), "\n")


def drop_shared_lines(
    docs: DataFrame, keep: list[str], into: str = "lines", min_length: int = 40, min_docs: int = 5, batches: int = BATCHES
) -> DataFrame:
    """The columns ``keep`` of every document and a struct column ``into`` with what is left of it.

    The struct has ``text``, ``n_lines`` (before dropping) and ``n_dropped``.  Lines of at least
    ``min_length`` characters that at least ``min_docs`` documents hold stay only in the last one.
    """
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    digests = staged(line_digests(docs, min_length).withColumn("batch", batch), "line-digests")
    runs = LineRuns(fresh_work_dir(spark, "line-runs"), docs.schema["doc_id"].dataType.simpleString())
    for number in range(batches):
        runs.add_batch(digests.where(F.col("batch") == number).select("doc_id", "digest"))
    shared = staged(runs.totals(spark).where(F.col("n_docs") >= min_docs).select("digest", "last_doc"), "shared-lines")
    dropped = (
        digests.join(shared, "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.array_sort(F.collect_set("line")).alias("places"))
    )
    rows = docs.select(F.struct(*keep).alias("doc"), F.col("doc_id").alias("of"), F.coalesce("text", F.lit("")).alias("text"))
    lines = text_lines(F.col("text"))
    # The places grow with the documents, so both sides are shuffled, in small tables as in large ones.
    places = staged(dropped, "dropped-lines").hint("merge")
    return rows.join(places, F.col("of").eqNullSafe(F.col("id")), "left").select(
        *[F.col(f"doc.{name}") for name in keep],
        F.struct(
            F.when(F.col("places").isNull(), F.col("text")).otherwise(without_lines(lines, F.col("places"))).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        ).alias(into),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every stored document has and loses, and a digest of the text that is left."""
    found = drop_shared_lines(documents(spark, root), ["doc_id"])
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
