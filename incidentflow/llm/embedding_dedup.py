"""Near-duplicate vectors, by comparing all vectors of a label.

Each label is cut into chunks of vectors, with a group for each pair of chunks, where a product of
matrices gives all cosines.  So no link is missed in a label of any size, and a task holds two
chunks at most.

Equal vectors are joined once.  Groups return a count for each vector and a few links that join
what belongs together, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import components, grouped, smallest_reachable, written

#: Vectors in a chunk, on average.
CELL = 8192
#: Room for rounding in cosines.
SLACK = 1e-12


def matrix(vectors: pa.Array) -> np.ndarray:
    """An array of equally long lists as a matrix of doubles."""
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def linked_rows(vectors: np.ndarray, copies: np.ndarray, ids: np.ndarray, one: np.ndarray, other: np.ndarray,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows ``one`` and ``other``, which may be the same.

    Returns for each row the number of vectors linked to it, and the first row reachable.
    """
    n, units = len(vectors), _unit(vectors)
    links, label = np.zeros(n, np.int64), np.arange(n)
    beside = units[other].T
    for rows in np.array_split(one, len(one) // 256 + 1):
        cosines = units[rows] @ beside
        found = cosines >= least - SLACK
        if one is other:
            found &= rows[:, None] < other
        a, b = np.nonzero(found)
        close = np.flatnonzero(cosines[a, b] < least + SLACK)
        a, b = rows[a], other[b]
        kept = ids[a] != ids[b]
        # The last digits of a matrix product depend on its size.
        kept[close] &= (units[a[close]] * units[b[close]]).sum(1) >= least
        a, b = a[kept], b[kept]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        label = smallest_reachable(n, a, b, label)
    return links, label


def _joined(different: DataFrame, least: float) -> DataFrame:
    """(first_id, links, node, parent) of different vectors."""
    keys = ["label", "length"]
    different = different.withColumn("length", F.size("embedding"))
    chunks = written(different.groupBy(*keys).agg(F.ceil(F.count("*") / CELL).alias("chunks")), "vector_chunks")
    placed = (different.join(chunks, keys)
              .withColumn("chunk", F.expr("pmod(xxhash64(first_id), chunks)"))
              .withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
              .select(*keys, F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                      "chunk", "first_id", "copies", "embedding"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, [*keys, "low", "high"]):
            ids, low = group["first_id"].to_numpy(), group["chunk"].to_numpy() == group["low"].to_numpy()
            one = np.flatnonzero(low)
            links, label = linked_rows(
                matrix(group["embedding"].combine_chunks()), group["copies"].to_numpy(), ids, one,
                one if group["low"][0] == group["high"][0] else np.flatnonzero(~low), least)
            some = links > 0
            pair = np.sort(np.column_stack([ids, ids[label]])[some], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some]), pa.array(pair[:, 1]), pa.array(pair[:, 0])],
                ["first_id", "links", "node", "parent"])

    return (placed.repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high")
            .mapInArrow(join, "first_id long, links long, node long, parent long"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Groups of vectors linked by a cosine of ``least`` or more, within one label.

    ``vectors`` needs vec_id, embedding and label.  Returns for each of its rows vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id reachable, itself
    included) and kept (vec_id = component_id).  Vectors of different lengths are not linked.
    Each of the rows that repeat a vec_id has the links of all of them to others.
    A row without vec_id or label, or whose vector is null, empty, zero or has null or
    non-finite components, is linked with nothing.
    """
    whole = F.expr("""vec_id is not null and label is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))
        and exists(embedding, x -> x != 0)""")
    different = written(vectors.where(whole).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    links = written(_joined(different, least), "vector_links")
    roots = components(links.where("node != parent"), "vector_components")
    counts = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = (different.join(counts, "first_id", "left").join(roots, F.col("first_id") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("parent", "first_id").alias("root")))
    ids = vectors.select("vec_id", F.when(whole, F.col("label")).alias("label"), "embedding")
    return (ids.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
