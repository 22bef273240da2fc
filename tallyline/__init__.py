"""tallyline: word counts, per-client log means and item co-occurrence on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators built from
Spark's own expressions (``tallyline.operators``), the column expressions they
share (``tallyline.functions``), readers and writers for line tables and text
files (``tallyline.sources``, ``tallyline.sinks``), path-to-path batch jobs and
incremental merges (``tallyline.plans``) and Structured Streaming jobs
(``tallyline.streaming``).
"""

__version__ = "0.1.0"
