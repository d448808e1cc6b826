"""Typed tables of an input-package store.

A store is a folder of Parquet tables, one per name.  Typed tables carry a
``package_id`` (the model run's input set) followed by their dimension columns
and one measure column, in that order; the inferred key of a row is every
column but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Typed model tables with a package_id, dimension columns and one measure.
TYPED_TABLES = (
    "vre_factors",
    "base_load",
    "elec_prices",
    "dual_prices",
    "supply_curve",
    "supply_price",
    "transfer_limits",
    "load_scalars",
    "reserve_margins",
)


# A task that finds repeated rows holds those it gets, some hundred bytes each.
MOST_ROWS_PER_TASK = 1_000_000
# Fewer rows than this aren't worth a task of their own.
FEW_ROWS = 50_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table of the store; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, *columns: str, n_rows: int | None = None) -> DataFrame:
    """Rows dealt by ``columns`` over tasks that get at most about MOST_ROWS_PER_TASK each.

    The number of tasks grows with the ``n_rows`` (counted unless given), and so what a task holds
    does not.  Few rows stay in few tasks.  More tasks than cores are a multiple of the cores, so that
    no core waits while a last task runs alone.
    """
    n_rows = df.count() if n_rows is None else n_rows
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, -(-n_rows // MOST_ROWS_PER_TASK), min(cores, -(-n_rows // FEW_ROWS)))
    if n_tasks > cores:
        n_tasks = -(-n_tasks // cores) * cores
    return df.repartition(n_tasks, *columns)


def key_columns(df: DataFrame) -> list[str]:
    """All columns but the last: package_id plus the dimensions."""
    return df.columns[:-1]


def measure_column(df: DataFrame) -> str:
    return df.columns[-1]
