"""Near-duplicate documents by MinHash and an LSH forest, confirmed on whole shingle sets.

1. Each text becomes its set of word shingles, a digest of that set and 128 minima.
   Documents with one digest are one class, so exact copies cost nothing further on.
2. The minima are dealt to 16 sort orders of 8.  Each order is sorted over the cluster,
   and classes that share a prefix there are candidates.  The prefix is three minima long
   where few classes share it and longer where many do.  Candidates whose minima agree too
   rarely are left out; the rest form families.
3. Within a family, links are decided on the whole shingle sets.  A breadth-first search
   compares each text only with those not yet reached.  Large families are cut into
   chunks, and each pair of chunks is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import (BitTable, components, fixed_width, grouped,
                                     smallest_reachable, without_ids, written)
from incidentflow.llm.shingles import mix, shingle_set

TREES, DEPTH, SHALLOW = 16, 8, 3
HASHES = TREES * DEPTH
#: Classes that may share a prefix before a longer one is asked for.
REGION = 1024
#: Rows held at a time while candidates are sought.
HELD = 1 << 16
#: Texts in a chunk of a large family, and shingles.
CHUNK_TEXTS, CHUNK_SHINGLES = 128, 1 << 19

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:HASHES] | np.uint32(1), _SEEDS[HASHES:]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 128 hash functions over a set."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(low, (short[start:start + 1024, None] * _FACTORS + _SHIFTS).min(0), out=low)
    return low


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield (text.as_py() or "").encode("utf-8", "replace")


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, minima, sketch); the last three null for an empty set.

    ``minima`` holds them big-endian, so that bytes sort as numbers; ``sketch`` has the last
    four bits of each.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sizes, rest = [], []
            for text in _texts(batch.column(1)):
                found = shingle_set(text, words)
                sizes.append(len(found))
                if len(found):
                    low = minima(found)
                    bits = (low & np.uint32(15)).astype(np.uint8)
                    rest.append((xxhash.xxh3_128_digest(found.tobytes()),
                                 low.astype(">u4").tobytes(),
                                 (bits[::2] << 4 | bits[1::2]).tobytes()))
                else:
                    rest.append((None, None, None))
            columns = zip(*rest) if rest else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.array(column, pa.binary()) for column in columns)],
                ["doc_id", "n_shingles", "digest", "minima", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, minima binary, sketch binary")


def region_starts(orders: np.ndarray) -> np.ndarray:
    """Where a new candidate region starts among sorted rows of (tree, minima).

    Rows share a region when they agree on the tree and its first minima: three of them, or
    as many more as it takes to bring the region down to its intended size.
    """
    n, columns = orders.shape
    differs = orders[1:] != orders[:-1]
    common = np.concatenate([[0], np.where(differs.any(1), differs.argmax(1), columns)])
    depth = np.full(n, columns)
    for length in range(columns - 1, SHALLOW, -1):
        sizes = np.diff(np.append(np.flatnonzero(common < length), n))
        depth = np.where(np.repeat(sizes <= REGION, sizes), length, depth)
    return common < np.maximum(depth, np.append(0, depth[:-1]))


def similar_neighbours(orders: np.ndarray, sketches: np.ndarray, least: float) -> np.ndarray:
    """For each row, the first row it is joined with through similar rows of its region."""
    n = len(orders)
    region = np.cumsum(region_starts(orders))
    label = np.arange(n)
    for lag in range(1, min(n, REGION + 1)):
        left = np.flatnonzero(region[lag:] == region[:-lag])
        if not len(left):
            break
        left = left[label[left] != label[left + lag]]
        for part in np.array_split(left, len(left) // 8192 + 1):
            alike = part[(sketches[part] == sketches[part + lag]).mean(1) >= least]
            label = smallest_reachable(n, alike, alike + lag, label)
    return label


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """(node, parent): a few links that join all classes the forest finds similar."""
    # The share of minima on which a pair at the threshold agrees, less five deviations;
    # two unequal minima still share their last four bits once in 16.
    share = percent / 100 + (1 - percent / 100) / 16
    least = share - 5 * (share * (1 - share) / HASHES) ** 0.5

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked() -> tuple[pa.RecordBatch, pa.Table]:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["doc_id"].to_numpy()
            orders = np.column_stack([table["tree"].to_numpy().astype(np.uint32),
                                      fixed_width(table["path"], ">u4").astype(np.uint32)])
            packed = fixed_width(table["sketch"], np.uint8)
            first = ids[similar_neighbours(orders, np.hstack([packed >> 4, packed & 15]), least)]
            apart = first != ids
            pair = np.sort(np.column_stack([ids[apart], first[apart]]), axis=1)
            return pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 1]), pa.array(pair[:, 0])], ["node", "parent"]), table

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD:
                links, table = linked()
                yield links
                # The next rows may belong to the region that ends here.
                held = table.slice(table.num_rows - REGION).to_batches()
        if held:
            yield linked()[0]

    path = DEPTH * 4
    return (classes
            .select("doc_id", "minima", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
            .select("doc_id", "tree", "sketch", F.expr(f"substring(minima, tree * {path} + 1, {path})").alias("path"))
            .repartitionByRange("tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
            .mapInArrow(find, "node long, parent long"))


def linked_texts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set reachable over pairs with the asked-for similarity.

    A breadth-first search: each set is compared with those that nothing has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marked = np.zeros(codes.max() + 1, np.int32)
    label, left, left_codes = np.arange(len(sets)), np.arange(len(sets)), codes
    while len(left) > 1:
        first = left[0]
        queue = [first]
        left, left_codes = left[1:], left_codes[sizes[first]:]
        while queue and len(left):
            one = queue.pop()
            own = codes[ends[one] - sizes[one]:ends[one]]
            marked[own] = 1
            starts = np.cumsum(sizes[left]) - sizes[left]
            shared = np.add.reduceat(marked[left_codes], starts)
            marked[own] = 0
            reached = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
            if reached.any():
                queue.extend(left[reached])
                label[left[reached]] = first
                left_codes = left_codes[np.repeat(~reached, sizes[left])]
                left = left[~reached]
    return label


def confirmed_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, parent): links that join the texts of each family as their whole sets say.

    ``families`` has doc_id, family and n_shingles.
    """
    wanted = BitTable.of(families, "doc_id")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.has(batch.column(0))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t, words).tobytes()
                                            for t in _texts(batch.column(1))], pa.binary())],
                ["doc_id", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["family", "low", "high"]):
            ids = group["doc_id"].to_numpy()
            first = ids[linked_texts([np.frombuffer(s.as_buffer(), np.uint64)
                                      for s in group["shingles"]], percent)]
            apart = first != ids
            pair = np.sort(np.column_stack([ids[apart], first[apart]]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 1]), pa.array(pair[:, 0])], ["node", "parent"])

    chunks = families.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / CHUNK_TEXTS), F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).alias("chunks"))
    placed = (families.join(chunks, "family")
              .withColumn("chunk", F.expr("pmod(xxhash64(doc_id), chunks)"))
              .withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
              .select("doc_id", "family", F.least("chunk", "other").alias("low"),
                      F.greatest("chunk", "other").alias("high")))
    sets = (docs.select("doc_id", "text").where("doc_id is not null")
            .mapInArrow(whole_sets, "doc_id long, shingles binary").where("length(shingles) > 0"))
    return (sets.join(placed, "doc_id").repartition("family", "low", "high")
            .sortWithinPartitions("family", "low", "high")
            .mapInArrow(confirm, "node long, parent long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id and text.  Returns one row for each of its rows: doc_id,
    n_shingles (distinct runs of ``words`` words), component_id (the smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).

    A text with fewer words counts as one run; a null text or one without words is linked
    with nothing.  Rows that repeat a doc_id count as one document.  A row without doc_id
    stands alone: its component_id is null and it is kept.
    """
    signed = written(signatures(docs, words), "near_signatures")
    classes = signed.where("digest is not null and doc_id is not null").groupBy("digest")
    links = candidate_links(classes.agg(
        F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima"),
        F.first("sketch").alias("sketch")), percent)
    family = components(links, "near_families")
    member = family.select(F.col("node").alias("doc_id"), F.col("parent").alias("family")).unionByName(
        family.select(F.col("parent").alias("doc_id"), F.col("parent").alias("family")).distinct())
    light = classes.agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    families = written(light.join(member, light.first_id == member.doc_id)
                       .groupBy("doc_id", "family").agg(F.max("n_shingles").alias("n_shingles")),
                       "near_members")
    root = components(confirmed_links(docs, families, words, percent), "near_components")
    named = (light.join(root, light.first_id == root.node, "left")
             .select("digest", F.coalesce("parent", "first_id").alias("root")))
    return (signed.join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicates`` keeps."""
    dropped = written(near_duplicates(docs, words, percent).where("not kept").select("doc_id").distinct(), "near_dropped")
    return without_ids(docs, dropped)
