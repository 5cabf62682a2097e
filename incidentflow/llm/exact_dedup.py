"""Exact duplicates by sorting texts over the whole cluster.

Spark samples splitters and range-partitions the rows by the start of the normalised text,
its digest and the identifier, then sorts each partition, spilling where needed.  Equal texts
end up next to each other, and each text is compared in full with the one before it.  A group
of copies larger than a partition simply runs on into the next one: the texts at both ends of
every partition are kept, and their runs joined by a second, small comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import written

#: Characters of a text that take part in range partitioning, ahead of its digest.
SPLITTER_CHARS = 32


def normalised(text: str) -> F.Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _mark_runs(first_only: bool):
    """A function that marks the runs of equal neighbours in a sorted partition.

    Each row gets the first identifier and the size of its run, and whether it starts it.  The
    first and last run also get their number and, on the starting row, their text, as they may
    go on in the next partition.  ``first_only`` leaves out the rows that start no run.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = 2 * TaskContext.get().partitionId()
        held: list[pa.RecordBatch] = []  # rows of the open run, which may span many batches
        last, closed = None, False

        def marked(rows: list[pa.RecordBatch], starts: np.ndarray, edge_text: str | None) -> pa.RecordBatch:
            """Rows whose first run is at an end of the partition if ``edge_text`` is given."""
            table = pa.Table.from_batches(rows).combine_chunks()
            sizes = np.diff(np.append(starts, table.num_rows))
            at_edge = np.arange(table.num_rows) < (sizes[0] if edge_text is not None else 0)
            is_first = np.zeros(table.num_rows, bool)
            is_first[starts] = True
            new = {"keep_id": table["doc_id"].take(pa.array(np.repeat(starts, sizes))),
                   "group_size": pa.array(np.repeat(sizes, sizes)), "kept": pa.array(is_first),
                   "edge": pa.array(np.full(table.num_rows, number + closed), mask=~at_edge),
                   "edge_text": pa.array([edge_text] + [None] * (table.num_rows - 1), pa.string())}
            for name, column in new.items():
                table = table.append_column(name, column)
            return table.combine_chunks().to_batches()[0]

        for batch in batches:
            if not batch.num_rows:
                continue
            text = batch.column("normal_text")
            starts = np.flatnonzero(np.append(
                last is None or text[0].as_py() != last,
                pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)))
            rows = batch.drop_columns(["normal_text"])
            if first_only:
                rows, text = rows.take(pa.array(starts)), text.take(pa.array(starts))
                starts = np.arange(len(starts))
            if not len(starts):
                held += [rows] if rows.num_rows else []
                continue
            if held:
                yield marked([*held, rows.slice(0, starts[0])], np.array([0]), None if closed else last)
                closed = True
            if len(starts) > 1:
                whole = rows.slice(starts[0], starts[-1] - starts[0])
                yield marked([whole], starts[:-1] - starts[0], None if closed else text[int(starts[0])].as_py())
                closed = True
            held, last = [rows.slice(starts[-1])], text[int(starts[-1])].as_py()
        if held:
            yield marked(held, np.array([0]), last)

    return mark


def _sorted_runs(docs: DataFrame, carry: list[str], first_only: bool) -> DataFrame:
    """One row for each document, with its group; columns of ``carry`` come as carried_0 on."""
    rows = (docs.select("doc_id", normalised("text").alias("normal_text"),
                        *(F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carry)))
            .withColumn("text_sha256", F.sha2("normal_text", 256))
            .withColumn("start", F.substring("normal_text", 1, SPLITTER_CHARS)))
    order = ["start", "text_sha256", F.col("doc_id").asc_nulls_last()]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("start")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "normal_text")
    runs = written(rows.mapInArrow(
        _mark_runs(first_only),
        f"{kinds}, keep_id long, group_size long, kept boolean, edge long, edge_text string"), "exact_runs")

    ends = runs.where("edge_text is not null").groupBy("edge_text").agg(
        F.min(F.struct("edge", "keep_id")).alias("head"), F.sum("group_size").alias("total"),
        F.collect_list("edge").alias("edges"))
    # At most two rows for each partition, whatever the number of documents.
    ends = F.broadcast(ends.select("head", "total", F.explode("edges").alias("edge")))
    return (runs.join(ends, "edge", "left")
            .withColumn("keep_id", F.when(F.col("head").isNull(), F.col("keep_id")).otherwise(F.col("head.keep_id")))
            .withColumn("group_size", F.coalesce("total", "group_size"))
            .withColumn("kept", F.col("kept") & F.coalesce(F.col("edge") == F.col("head.edge"), F.lit(True))))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once white space is normalised.

    ``docs`` needs doc_id and text; null counts as the empty text.  Returns one row for each
    of its rows: doc_id, keep_id (the smallest doc_id of the group), group_size, kept and
    text_sha256 (of the normalised text).  Exactly one row of a group is kept: the one with
    the smallest doc_id, or one of several that share it.  Rows without doc_id come last.
    """
    return _sorted_runs(docs, [], False).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all their columns."""
    return _sorted_runs(docs, docs.columns, True).where("kept").select(
        *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(docs.columns)))
