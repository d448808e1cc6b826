"""Tasks get a bounded number of rows however large a table is, and keys are worked out once."""

from delivered import write_store
from gridframe.operators.restatements import current_deliveries
from gridframe.plans.deliveries import open_deliveries
from gridframe.sources import tables


def rows_by_task(df):
    return [n for n in df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]


def store(spark, root):
    lines = [f" {hour},+{hour}.5" for hour in range(1, 401)]
    return write_store(spark, f"{root}/store", {"baseload": "hour integer, Load number"}, (1, 5, "baseload", 1, 1, lines))


def test_lines_are_spread_by_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MOST_ROWS_PER_TASK", 50)
    lines = open_deliveries(spark, store(spark, scratch)).accepted.select("line_no")
    found = rows_by_task(lines)
    assert sum(found) == 400 and max(found) < 100


def test_no_task_is_left_to_run_alone(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "FEW_ROWS", 10)
    spread = lambda n_rows: tables.spread(spark.range(n_rows), "id").rdd.getNumPartitions()
    assert [spread(n) for n in (0, 10, 11, 10 * cores, 1000)] == [1, 1, 2, cores, cores]
    monkeypatch.setattr(tables, "MOST_ROWS_PER_TASK", 100)
    assert spread(100 * cores + 1) == 2 * cores
