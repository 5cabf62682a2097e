"""Writing the keyed table to an external search index through its Spark connector.

Only option builders: the connector jar (``org.elasticsearch:elasticsearch-spark-30``)
must be on the classpath, and nothing here is exercised by the tests.  The document
id is the key column, so a later write of an id replaces the whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from incidentflow.sources.topic import _require_connector

INDEX_FORMAT = "org.elasticsearch.spark.sql"
INDEX_PACKAGE = "org.elasticsearch:elasticsearch-spark-30_2.13:<connector version>"


def index_options(nodes: str, index: str, key: str = "eventid",
                  batch_entries: int = 1000, batch_bytes: str = "1mb") -> dict[str, str]:
    """Connector options: replace whole documents by ``key`` in ``index`` (a bare name, no type)."""
    return {
        "es.nodes": nodes,
        "es.resource": index,
        "es.mapping.id": key,
        "es.write.operation": "index",
        "es.batch.size.entries": str(batch_entries),
        "es.batch.size.bytes": batch_bytes,
    }


def write_index(df: DataFrame, nodes: str, index: str, key: str = "eventid") -> None:
    try:
        df.write.format(INDEX_FORMAT).options(**index_options(nodes, index, key)).mode("append").save()
    except Exception as err:
        _require_connector(err, "search index", INDEX_PACKAGE)
        raise
