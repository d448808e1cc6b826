"""Small stores of delivered files, made up for tests."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

DAY = datetime(2026, 3, 1)


def write_store(spark: SparkSession, root: str, layout: dict[str, str], *deliveries: tuple) -> str:
    """Write deliveries (id, package, resource, day sent, day received, lines) and their manifest.

    ``layout`` gives each resource's fields, such as ``"region integer, Load number"``.  Its file is
    named after it.  A line after another arrives a second later.  Delivery 1 is loaded twice.
    """
    fields = {name: [field.split() for field in text.split(",")] for name, text in layout.items()}
    spark.createDataFrame(
        [(name, f"{name}.csv", i, *field) for name, declared in fields.items() for i, field in enumerate(declared, 1)],
        "resource string, file_name string, position long, field string, field_type string",
    ).write.parquet(f"{root}/package_fields.parquet")
    rows = [
        (i, package, n, f"{name}.csv", line, DAY + timedelta(sent), DAY + timedelta(received, n))
        for i, package, name, sent, received, lines in deliveries
        for n, line in enumerate([",".join(field for field, _ in fields.get(name, [])), *lines], 1)
    ]
    schema = "delivery_id long, package_id long, line_no long, file_name string, line string, sent_at timestamp, received_at timestamp"
    lines = spark.createDataFrame(rows, schema)
    lines.union(lines.where("delivery_id = 1")).write.parquet(f"{root}/csv_lines.parquet")
    return root
