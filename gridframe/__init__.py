"""gridframe: Spark jobs that ingest, validate, publish and analyse the input
package of an electricity-system model.

The package is a set of small typed tables (load, prices, supply steps,
capacity factors, transfer limits) described by a manifest, and delivered as
CSV files.  Everything here is expressed with Spark DataFrames so that the same
code runs on a laptop and on a cluster:

* ``gridframe.sources``    reading typed tables, the manifest and raw CSV lines
* ``gridframe.functions``  column expressions (cell typing, key text, scalars)
* ``gridframe.operators``  DataFrame-in / DataFrame-out building blocks
* ``gridframe.plans``      end-to-end jobs taking ``(spark, root)``
* ``gridframe.streaming``  Structured Streaming ingestion of deliveries
"""

__version__ = "0.1.0"
