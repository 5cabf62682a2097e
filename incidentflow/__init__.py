"""incidentflow: batch and streaming analytics over incident records on Apache Spark.

The package cleans raw incident CSV rows, carries them as JSON messages on a topic,
enriches them with casualty totals and severity bands, keeps the newest version of
every incident in a keyed table, and answers trend, ranking, distribution and
text-search questions.  Every operator is a lazy DataFrame transform, so the same
code serves a batch backfill, a Structured Streaming micro-batch and a report.
"""

__version__ = "0.1.0"
