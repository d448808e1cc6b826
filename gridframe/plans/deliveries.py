"""Jobs over delivered CSV files (``csv_lines`` and the ``package_fields``
manifest): ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators import deliveries as D
from gridframe.operators import history as H
from gridframe.operators import restatements as R
from gridframe.operators import validation as V
from gridframe.operators.index_sets import index_set_gaps as find_gaps
from gridframe.session import fresh_work_dir
from gridframe.sources import deliveries as lines_source
from gridframe.sources.manifest import Manifest, catalog, load_manifest
from gridframe.sources.tables import read_table


@dataclass
class Deliveries:
    """Everything the delivery jobs start from."""

    manifest: Manifest
    raw: DataFrame

    @cached_property
    def headers(self) -> DataFrame:
        """Deliveries with a header line, from these lines alone."""
        return lines_source.delivery_headers(lines_source.first_lines(self.raw), self.manifest)

    @cached_property
    def arrived(self) -> DataFrame:
        """All deliveries, also those without a header line."""
        return lines_source.delivery_headers(lines_source.arrivals(self.raw), self.manifest)

    def checked(self, deliveries: DataFrame) -> DataFrame:
        """Checked data lines of some deliveries."""
        return lines_source.checked_lines(self.raw, deliveries, self.manifest)

    @property
    def accepted(self) -> DataFrame:
        return self.checked(self.headers.where("accepted"))

    @property
    def in_force(self) -> DataFrame:
        """The good lines of each package's current deliveries, as cell texts."""
        return R.good_rows(self.checked(R.current_deliveries(self.headers)))


def open_deliveries(spark: SparkSession, root: str, resource: str | None = None) -> Deliveries:
    """The store's deliveries, or those of one resource's file; that limit reaches the scan."""
    manifest = load_manifest(read_table(spark, root, "package_fields"))
    raw = read_table(spark, root, "csv_lines")
    if resource is not None:
        raw = raw.where(F.col("file_name") == manifest[resource].file_name)
    return Deliveries(manifest, raw)


def check_header(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files whose header differs from the declared field list."""
    return V.check_header(open_deliveries(spark, root).headers)


def check_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every bad data cell and every line with the wrong number of cells."""
    return V.check_cells(open_deliveries(spark, root).accepted)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every delivery, without writing anything."""
    d = open_deliveries(spark, root)
    return V.delivery_report(d.arrived, d.accepted)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Header and cell checks summarized per delivered file name."""
    return V.validation_report(delivery_report(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected data lines of accepted deliveries with their first problem."""
    return V.quarantine(open_deliveries(spark, root).accepted)


def read_baseload_csv(spark: SparkSession, root: str) -> DataFrame:
    """Accepted BaseLoad.csv deliveries as typed rows."""
    d = open_deliveries(spark, root, "baseload")
    return V.read_resource(d.accepted, d.manifest["baseload"])


def read_capfactorvre_csv(spark: SparkSession, root: str) -> DataFrame:
    """Accepted CapFactorVRE.csv deliveries with keys narrowed to integers."""
    d = open_deliveries(spark, root, "capfactorvre")
    return V.read_resource(d.accepted, d.manifest["capfactorvre"], narrow_keys=True)


def read_resource(spark: SparkSession, root: str, resource: str | None = None) -> DataFrame:
    """Typed cells of one resource's accepted deliveries, or of all resources'.

    One row per cell, with its value in the column of its declared type.  Each resource read is
    also registered as a view of its declared columns, named after it.
    """
    d = open_deliveries(spark, root, resource)
    register_resources(d, [resource] if resource is not None else list(d.manifest.resources))
    return V.typed_cells(d.accepted)


def register_resources(d: Deliveries, names: list[str]) -> None:
    """Register resources as views of their declared columns, read from the manifest's files."""
    accepted = d.accepted
    for name in names:
        typed = V.read_resource(accepted, d.manifest[name])
        typed.select(*[field.name for field in d.manifest[name].fields]).createOrReplaceTempView(name)


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest declared type of each column of each delivery, to draft a manifest."""
    d = open_deliveries(spark, root)
    known = d.headers.where(F.col("resource").isNotNull())
    return V.describe_table(lines_source.data_lines(d.raw, known, d.manifest), known)


def schema_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct header seen per file name, with first and last receipt."""
    return D.schema_drift_by_file(open_deliveries(spark, root).headers)


def delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Time between sending and receiving files, per file name."""
    return D.delivery_lateness(read_table(spark, root, "csv_lines"))


DELIVERY_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT file_name, delivery_id, sent_at, received_at FROM csv_lines)
SELECT file_name, count(DISTINCT delivery_id) AS n_deliveries,
       max((epoch_us(received_at) - epoch_us(sent_at)) // 1000000) AS max_lateness_s,
       count(DISTINCT CASE WHEN epoch_us(received_at) - epoch_us(sent_at) > 3600000000 THEN delivery_id END) AS n_late
FROM d GROUP BY file_name
"""


def latest_delivery_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The delivery in force per package and file, and how many it superseded."""
    return D.latest_delivery_per_file(read_table(spark, root, "csv_lines"))


LATEST_DELIVERY_PER_FILE_SQL = """
WITH d AS (SELECT DISTINCT package_id, file_name, delivery_id, sent_at FROM csv_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY package_id, file_name ORDER BY sent_at DESC, delivery_id DESC) AS rn,
             count(*) OVER (PARTITION BY package_id, file_name) AS n FROM d)
SELECT package_id, file_name, delivery_id AS current_delivery_id, sent_at AS current_sent_at, n - 1 AS n_superseded
FROM r WHERE rn = 1
"""


def unknown_files(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose file name matches no manifest file, with a likely resource."""
    manifest = load_manifest(read_table(spark, root, "package_fields"))
    return D.unknown_files(read_table(spark, root, "csv_lines"), manifest)


UNKNOWN_FILES_SQL = """
WITH f AS (SELECT DISTINCT resource, file_name FROM package_fields)
SELECT c.delivery_id, c.package_id, c.file_name,
       (SELECT min(f.resource) FROM f WHERE lower(f.file_name) = lower(c.file_name)) AS guess,
       count(DISTINCT c.line_no) AS n_lines
FROM csv_lines c WHERE c.file_name NOT IN (SELECT file_name FROM f)
GROUP BY c.delivery_id, c.package_id, c.file_name
"""


def suggest_names(spark: SparkSession, root: str) -> DataFrame:
    """The declared name probably meant by each misspelt file name or header name."""
    d = open_deliveries(spark, root)
    unknown = d.raw.where(~F.col("file_name").isin(*d.manifest.by_file)).select("delivery_id", "file_name").distinct()
    return D.suggest_names(d.headers, unknown, d.manifest)


def package_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Manifest resources without an accepted delivery, per delivered package."""
    d = open_deliveries(spark, root)
    return D.package_completeness(d.arrived, d.manifest)


def upsert_restated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the delivery in force per package and resource; restatements replace."""
    return open_deliveries(spark, root).in_force


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Values a restated file changed relative to the delivery it replaced."""
    d = open_deliveries(spark, root)
    pairs = R.latest_two(d.headers)
    return R.restatement_diff(d.checked(pairs), pairs, d.manifest)


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered input value with the time for which it was in force, kept as a table.

    ``values_as_of`` reads from it the inputs that were known at any past time.
    """
    d = open_deliveries(spark, root)
    spans = H.spans_in_force(d.arrived.where(F.col("resource") != H.SET_TABLE))
    history = H.value_history(d.checked(spans), spans)
    path = fresh_work_dir(spark, "value-history")
    history.write.partitionBy("resource").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def index_set_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Regions, technologies, years, seasons, hours and end uses that some file of a package lacks."""
    d = open_deliveries(spark, root)
    current = R.current_deliveries(d.headers)
    return find_gaps(d.checked(current), current, d.manifest)


def tech_parameter_sheet(spark: SparkSession, root: str) -> DataFrame:
    """All per-technology parameters side by side, per package and technology."""
    d = open_deliveries(spark, root)
    return R.tech_parameter_sheet(d.in_force, d.manifest)


def open_package(spark: SparkSession, root: str) -> DataFrame:
    """Register every resource of the manifest as a typed view; list the catalog of columns."""
    d = open_deliveries(spark, root)
    register_resources(d, list(d.manifest.resources))
    return catalog(read_table(spark, root, "package_fields"))


OPEN_PACKAGE_SQL = """
SELECT DISTINCT resource, position, field,
       CASE field_type WHEN 'integer' THEN 'bigint' WHEN 'number' THEN 'double' WHEN 'string' THEN 'string' END
       AS spark_type
FROM package_fields
"""
