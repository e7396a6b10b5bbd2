"""millrace: plant-monitoring data jobs on Spark.

Sensor readings arrive on a message topic as ``NS;SensorID;Value;Time`` lines; the jobs here
parse them, keep the numeric ones and maintain per-sensor averages, in batch and as
Structured Streaming queries. Next to that pipeline live the group's smaller jobs: label and
word counts over a second topic, keyed lookups and bulk changes of a worker table, scans and
copies of a word-count table, and typed reading and writing of JSON documents.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so the same code serves a bounded table and a stream and runs wherever the
session runs.
"""

__version__ = "0.1.0"
