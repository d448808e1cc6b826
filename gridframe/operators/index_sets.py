"""Index values that one file of a package has and another lacks.

Regions, technologies, years, seasons, hours and end uses index a package's files.  An index from
each value to the files that hold it is set against the files that should, so no value is paired
with all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.history import plain_text
from gridframe.sources.manifest import Manifest

INDEX_FIELDS = ("region", "tech", "year", "season", "hour", "enduse_cat")
# End uses are written in different case and with outer spaces.
LOOSE_FIELD = "enduse_cat"


def held_values(checked: DataFrame) -> DataFrame:
    """Distinct index values per package and resource, as text."""
    fields = F.filter(F.sequence(F.lit(1), F.size("field_names")), lambda at: F.element_at("field_names", at).isin(*INDEX_FIELDS))
    cells = F.transform(
        fields,
        lambda at: F.struct(
            F.element_at("field_names", at).alias("field"),
            plain_text(F.element_at("cells", at), F.element_at("field_types", at)).alias("value"),
        ),
    )
    loose = F.nullif(F.upper(F.trim("held.value")), F.lit(""))
    return (
        checked.where(~F.col("bad"))
        .select("package_id", "resource", F.explode(cells).alias("held"))
        .select("package_id", "resource", "held.field", F.when(F.col("held.field") == LOOSE_FIELD, loose).otherwise(F.col("held.value")).alias("value"))
        .where("value IS NOT NULL")
        .distinct()
    )


def index_set_gaps(checked: DataFrame, current: DataFrame, manifest: Manifest) -> DataFrame:
    """One row per value of an index field that a package's file lacks and another one holds.

    ``checked`` are the lines of the ``current`` deliveries.  A delivery without a good line lacks
    every value.
    """
    declared = F.create_map(
        *[
            part
            for resource in manifest.resources.values()
            for part in (F.lit(resource.name), F.array(*[F.lit(name) for name in resource.names if name in INDEX_FIELDS]).cast("array<string>"))
        ]
    )
    wanting = current.select("package_id", "resource", F.explode(declared[F.col("resource")]).alias("field"))
    wanting = wanting.groupBy("package_id", "field").agg(F.collect_set("resource").alias("declaring"))
    holders = held_values(checked).groupBy("package_id", "field", "value").agg(F.collect_set("resource").alias("holding"))
    return holders.join(wanting, ["package_id", "field"]).select(
        "package_id",
        F.explode(F.array_except("declaring", "holding")).alias("resource"),
        "field",
        "value",
        F.size("holding").cast("bigint").alias("n_resources"),
    )
