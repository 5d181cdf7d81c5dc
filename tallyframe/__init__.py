"""tallyframe: batch analytics over delimited text and tables, built on Spark DataFrames.

The package is organised in layers:

* ``tallyframe.functions`` - column expressions (Java-style splitting and trimming,
  strict and lenient date reading, weekday labels, line rendering).
* ``tallyframe.sources`` - readers for text folders and tables, and text sinks.
* ``tallyframe.operators`` - reusable ``DataFrame -> DataFrame`` operators (word and tag
  counts, joins, aggregates, rankings, sparse matrix product, validation).
* ``tallyframe.plans`` - the analytic queries and whole jobs, one module per domain.
* ``tallyframe.streaming`` - incremental versions of the counting jobs.
"""

__version__ = "0.1.0"
