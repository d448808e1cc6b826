"""The package manifest: resources, the file each arrives in, and typed fields.

The manifest is metadata, like a schema: a few dozen resources with a handful
of fields each.  It is read once on the driver to build ``StructType`` schemas,
and it is shipped to executors as a broadcast table when lines of delivered
files are checked against it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gridframe.functions.cells import DECLARED_TYPES, INTEGER, NUMBER, SPARK_TYPES, STRING

_SPARK_TYPE_OBJECTS = {INTEGER: LongType(), NUMBER: DoubleType(), STRING: StringType()}


class ManifestError(ValueError):
    """The manifest contradicts itself or declares an unknown type."""


@dataclass(frozen=True)
class Field:
    name: str
    declared: str
    position: int

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.declared]


@dataclass(frozen=True)
class Resource:
    name: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def key_fields(self) -> tuple[Field, ...]:
        """Dimension fields: all but the last; for a set table only the first."""
        if self.name == "tech_subsets":
            return self.fields[:1]
        return self.fields[:-1]

    @property
    def measure(self) -> Field:
        return self.fields[-1]

    def integral(self, field: Field) -> bool:
        """Number-typed dimension fields must hold whole numbers."""
        return field.declared == NUMBER and field in self.key_fields

    @property
    def clean_line_pattern(self) -> str:
        """A pattern that only whole valid lines without quotes match.

        Digit counts are bounded so that every match is certainly in range
        (18 digits fit 64 bits; 200 digits with a two-digit exponent stay
        finite); a valid line outside those bounds simply takes the slower
        cell-by-cell check.
        """
        integer = r"[+-]?[0-9]{1,18}"
        whole = r"[+-]?[0-9]{1,18}(?:\.0*)?"
        number = r"[+-]?(?:[0-9]{1,200}(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,2})?"
        parts = []
        for f in self.fields:
            if f.declared == STRING:
                parts.append("[^,]*")
            else:
                value = integer if f.declared == INTEGER else whole if self.integral(f) else number
                parts.append(rf"\s*(?:{value})?\s*")
        return r"\A" + ",".join(parts) + r"\z"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, _SPARK_TYPE_OBJECTS[f.declared], True) for f in self.fields]
        )


@dataclass(frozen=True)
class Manifest:
    resources: dict[str, Resource]

    @cached_property
    def by_file(self) -> dict[str, Resource]:
        return {r.file_name: r for r in self.resources.values()}

    def __getitem__(self, name: str) -> Resource:
        return self.resources[name]

    @cached_property
    def clean_line_pattern(self) -> str:
        """One pattern for the valid lines of all resources, each after its resource's name and a comma."""
        names: dict[str, list[str]] = {}
        for r in self.resources.values():
            names.setdefault(r.clean_line_pattern.removeprefix(r"\A").removesuffix(r"\z"), []).append(re.escape(r.name))
        return r"\A(?:" + "|".join(f"(?:{'|'.join(same)}),{line}" for line, same in names.items()) + r")\z"

    def clean_line_check(self, text, resource):
        """Column: true when ``text`` is a valid, unquoted line of ``resource``.

        A branch per resource would make a method too long for the JVM to compile.
        """
        return (F.instr(text, '"') == 0) & F.concat(resource, F.lit(","), text).rlike(self.clean_line_pattern)

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per resource, keyed by file name, for broadcast joins."""
        schema = StructType(
            [
                StructField("file_name", StringType(), False),
                StructField("resource", StringType(), False),
                StructField("field_names", ArrayType(StringType()), False),
                StructField("field_types", ArrayType(StringType()), False),
                StructField("field_integral", ArrayType(BooleanType()), False),
            ]
        )
        rows = [
            (
                r.file_name,
                r.name,
                [f.name for f in r.fields],
                [f.declared for f in r.fields],
                [r.integral(f) for f in r.fields],
            )
            for r in self.resources.values()
        ]
        return F.broadcast(spark.createDataFrame(rows, schema))


def load_manifest(package_fields: DataFrame) -> Manifest:
    """Read and check the manifest table (resource, file_name, position, field, field_type)."""
    return manifest_of(
        package_fields.select("resource", "file_name", "position", "field", "field_type").distinct().collect()
    )


def manifest_of(rows: Iterable[tuple[str, str, int, str, str]]) -> Manifest:
    """The manifest of (resource, file name, position, field, declared type) rows.

    Raises ``ManifestError`` for an unknown declared type, a resource named
    with two file names, two fields at one position of a resource, or two
    resources delivered in the same file.
    """
    files: dict[str, str] = {}
    fields: dict[str, dict[int, Field]] = {}
    for resource, file_name, position, field, declared in rows:
        if declared not in DECLARED_TYPES:
            raise ManifestError(f"{resource}.{field}: unknown type {declared!r}")
        if files.setdefault(resource, file_name) != file_name:
            raise ManifestError(f"resource {resource} is declared with two file names")
        by_position = fields.setdefault(resource, {})
        if position in by_position:
            raise ManifestError(f"resource {resource} has two fields at position {position}")
        by_position[position] = Field(field, declared, int(position))
    resources = {
        name: Resource(name, files[name], tuple(by_position[p] for p in sorted(by_position)))
        for name, by_position in sorted(fields.items())
    }
    seen: dict[str, str] = {}
    for r in resources.values():
        if seen.setdefault(r.file_name, r.name) != r.name:
            raise ManifestError(f"file {r.file_name} is declared for two resources")
    return Manifest(resources)


def catalog(package_fields: DataFrame) -> DataFrame:
    """The manifest as a catalog of columns: resource, position, field, spark_type."""
    spark_type = F.create_map(*[x for t in DECLARED_TYPES for x in (F.lit(t), F.lit(SPARK_TYPES[t]))])
    return package_fields.select(
        "resource",
        "position",
        "field",
        spark_type[F.col("field_type")].alias("spark_type"),
    ).distinct()
