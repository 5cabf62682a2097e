"""Removing long byte strings that occur earlier in the corpus, with a positional BWT.

Comparing every string of 100 bytes with all others is made local by anchors.  The anchor of a
string is its 20-byte part with the smallest hash, so equal strings have equal anchors, and
neighbouring strings mostly share one.  Strings whose anchor occurs once in the corpus are
settled.  The others meet by anchor, as passages lined up on it.

Lined-up passages are compared with a Burrows-Wheeler order refined a byte at a time: an order
of all passages from the anchor on becomes, by one stable sort on the byte before, the order
from one byte earlier.  No step sorts whole suffixes again, and in each order equal strings
stand side by side as an interval, whose earliest member is the one that stays.

Frequent anchors, such as those in common lines, would bring too many passages together.  Their
passages are cut into parts that meet by the 81 bytes that all strings of a part share.  Of equal
passages, a map task sends the first only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import BitTable, written
from incidentflow.llm.shingles import byte_sums, mix

ANCHOR = 20
#: Occurrences from which an anchor's passages are cut into parts of so many strings.
FREQUENT, SHIFT = 1000, 20
#: Strings looked at together in a long text, passages compared together, and passages held in
#: a map task.
PIECE, HELD_PASSAGES, HELD_ROWS = 1 << 17, 1 << 14, 1 << 16


def string_anchors(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings of ``length`` bytes that share an anchor.

    Yields arrays of the first string's start, the number of strings, the anchor's place and its
    key.  Of several smallest hashes in a string, the first is the anchor.
    """
    width = length - ANCHOR + 1
    for start in range(0, len(data) - length + 1, PIECE):
        sums, scale = byte_sums(data[start:start + PIECE + length - 1])
        key = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * scale[:len(sums) - ANCHOR])
        least = key & ~np.uint64(0xFFFFFF) | np.arange(len(key), dtype=np.uint64)
        reach = 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        place = place[first]
        yield first + start, np.diff(np.append(first, len(least))), place + start, key[place].view(np.int64)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text.is_valid:
                yield doc_id, text.as_py().encode("utf-8", "replace")


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(key, n) of the anchors that occur more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

        for _, text in _documents(batches):
            held += [keys for *_, keys in string_anchors(np.frombuffer(text, np.uint8), length)]
            if len(held) > 5000:
                yield counted()
                held = []
        if held:
            yield counted()

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")


_PASSAGES = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                       ("anchor", pa.int64()), ("passage", pa.binary())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _order(doc_id: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers that order places in the corpus; the same place has the same number."""
    order = np.lexsort((place, doc_id))
    new = np.append(0, (doc_id[order][1:] != doc_id[order][:-1]) | (place[order][1:] != place[order][:-1]))
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _parts(first: int, count: int, anchor: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Cut a run of strings into parts that have most of their bytes in common.

    Yields the first string, the number of strings and where the common bytes start.  The cuts
    lie at fixed distances from the anchor, so equal strings are in parts with equal common bytes.
    """
    while count:
        back = (anchor - first) // SHIFT * SHIFT  # of the last string in this part
        some = min(count, anchor - back - first + 1)
        yield first, some, anchor - back
        first, count = first + some, count - some


def _passages(repeated: BitTable, frequent: BitTable, length: int):
    """A function from documents to passages whose strings may occur elsewhere.

    A row without passage is a span that the same task has seen earlier in the corpus; its
    ``anchor`` is where it ends.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        seen: dict[tuple[int, bytes], tuple[int, int, int, int]] = {}
        later: list[tuple] = []

        def add(bucket: int, doc_id: int, start: int, anchor: int, passage: bytes) -> None:
            key, new = (anchor - start, passage), (doc_id, start, anchor, bucket)
            old = seen.setdefault(key, new)
            if old[:2] != new[:2]:
                seen[key], copy = min(old, new), max(old, new)
                later.append((hash(copy[:2]), copy[0], copy[1], copy[1] + len(passage), None))

        def rows() -> pa.RecordBatch:
            found = later + [(b, d, s, p, passage) for (_, passage), (d, s, p, b) in seen.items()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*found), _PASSAGES)], schema=_PASSAGES)

        for doc_id, text in _documents(batches):
            for runs in string_anchors(np.frombuffer(text, np.uint8), length):
                key = runs[-1]
                wanted = repeated.has(key)
                often = frequent.has(key[wanted]).tolist()
                for s, n, p, k, split in zip(*(x[wanted].tolist() for x in runs), often):
                    if split:
                        for start, some, common in _parts(s, n, p, length):
                            core = xxhash.xxh3_64_digest(text[common:common + length - SHIFT + 1])
                            add(int.from_bytes(core, signed=True), doc_id, start, p, text[start:start + some - 1 + length])
                    else:
                        add(k, doc_id, s, p, text[s:s + n - 1 + length])
                if len(seen) + len(later) >= HELD_ROWS:
                    yield rows()
                    seen.clear()
                    later.clear()
        if seen:
            yield rows()

    return cut


def earlier_strings(passages: list[bytes], lead: np.ndarray, when: np.ndarray, length: int) -> np.ndarray:
    """Which strings of passages lined up on their anchors also occur in an earlier passage.

    ``lead`` is the number of bytes before each anchor and ``when`` orders the anchors in the
    corpus.  Returns a matrix with a row for each passage and a column for each string.
    """
    width = length - ANCHOR  # bytes before an anchor at most
    sizes = np.array([len(p) for p in passages])
    table = np.zeros((len(passages), width + length), np.uint8)
    owner = np.repeat(np.arange(len(passages)), sizes)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + (width - lead)[owner]
    table[owner, column] = np.frombuffer(b"".join(passages), np.uint8)
    strings = sizes - length + 1
    earlier = np.zeros((len(passages), width + 1), bool)

    order = np.argsort(np.ascontiguousarray(table[:, width:]).view(f"V{length}").ravel(), kind="stable")
    for back in range(width + 1):
        if back:
            order = order[np.argsort(table[order, width - back], kind="stable")]
        rows = order[(lead[order] >= back) & (lead[order] - back < strings[order])]
        if len(rows) > 1:
            text = table[rows, width - back:width - back + length]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]).any(1)))
            oldest = np.repeat(np.minimum.reduceat(when[rows], first), np.diff(np.append(first, len(rows))))
            earlier[rows, lead[rows] - back] = when[rows] > oldest
    return earlier


def _spans(length: int):
    """A function from passages, sorted by bucket, to the spans that occur earlier."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def found(table: pa.Table) -> pa.RecordBatch:
            ids, start, anchor = (table[c].to_numpy() for c in ("doc_id", "start", "anchor"))
            earlier = earlier_strings(table["passage"].to_pylist(), anchor - start, _order(ids, anchor), length)
            turns = np.diff(np.pad(earlier, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, first = np.nonzero(turns == 1)
            last = np.nonzero(turns == -1)[1]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(start[row] + first), pa.array(start[row] + last - 1 + length)], schema=_SPANS)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            known = table.filter(table["passage"].is_null())
            if known.num_rows:
                yield known.select(["doc_id", "start", "anchor"]).combine_chunks().rename_columns(_SPANS.names).to_batches()[0]
            table = table.filter(table["passage"].is_valid())
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows >= HELD_PASSAGES:
                bucket = held["bucket"].to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                if cut:
                    yield found(held.slice(0, cut).combine_chunks())
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield found(held.combine_chunks())

    return compare


def _cut_out(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of a text without the spans, and the number of separate cuts."""
    kept, at, cuts = [], 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > at or not cuts:
            cuts += 1
            kept.append(text[at:span["start"]])
        at = max(at, span["end"])
    return b"".join([*kept, text[at:]]), cuts


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut out of each text the bytes covered by a string of ``length`` bytes that starts earlier.

    ``docs`` needs doc_id and text.  Earlier means in a document with a smaller doc_id, or
    further up in the same one; strings lie within one document.  Returns for each row doc_id,
    n_bytes, n_removed, n_spans (separate cuts) and kept (the bytes left, joined).

    A null text is empty.  Rows with one doc_id are taken for copies of one document, none of
    which is earlier.  Rows without doc_id stay whole and are not earlier than any other.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    anchors = written(repeated_anchors(texts, length), "passage_anchors")
    passages = texts.mapInArrow(
        _passages(BitTable.of(anchors, "key"), BitTable.of(anchors.where(F.col("n") >= FREQUENT), "key"), length),
        "bucket long, doc_id long, start long, anchor long, passage binary")
    spans = written(passages.repartition("bucket").sortWithinPartitions("bucket")
                    .mapInArrow(_spans(length), "doc_id long, start long, end long"), "passage_spans")

    # Only documents with cuts are shuffled to meet them.
    touched = BitTable.of(spans.select("doc_id").distinct(), "doc_id").column(F.col("doc_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode("utf-8", "replace") for t in batch.column(1)]
            done = [_cut_out(t, s.as_py() or []) for t, s in zip(texts, batch.column(2))]
            size = np.array([len(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(size - np.array([len(k) for k, _ in done], np.int64)),
                 pa.array([n for _, n in done], pa.int64()), pa.array([k for k, _ in done], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("touched", touched)
    whole = rows.where("not touched").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    by_document = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return whole.unionByName(
        rows.where("touched").drop("touched").join(by_document, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
