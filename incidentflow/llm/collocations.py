"""Collocations: the phrases of two or three words that stand together most unusually often.

A first pass counts all words and pairs.  Phrases then grow from pairs, best first: a phrase can
score no more than the share of its first word, or of its last, that its pair there covers.  A
second pass therefore counts only triples whose pairs reach a score floor by that bound, and those
around pairs above the floor, which such triples may replace.  Everything above the floor is then
known exactly.  Languages with too few phrases there get a lower floor and another pass.

Words are counted by 64-bit hashes, whose strings are kept beside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentflow.llm.frames import BitTable, bounded_batches, written
from incidentflow.llm.shingles import byte_sums, mix

#: What ends a piece of text; no phrase goes across.  Spaces and tabs only part words.
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
UNKNOWN = "und"
#: Bytes looked at together, and words counted together.
SLICE, HELD = 1 << 18, 1 << 21
#: The first floor lets in this many pairs for each phrase asked for; each further one four times as many.
PAIRS = 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[list(BREAKS)] = True
_PARTS = _BREAK.copy()
_PARTS[[0x20, 0x09]] = True
_HEAD = 0x5555555555555555  # tells the keys of one kind from those of another


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of its piece, start and end of each word of ``text``, with A-Z taken as a-z."""
    data = np.frombuffer(text, np.uint8)
    out, start, piece = [], 0, 0
    while start < len(data):
        end = start + SLICE
        while end < len(data) and not _PARTS[data[end]]:
            end += 1
        part = _LOWER[data[start:end]]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~_PARTS[part]
        turns = np.diff(inside)
        first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sums, scale = byte_sums(part)
        pieces = np.cumsum(_BREAK[part], dtype=np.int64) + piece
        out.append((mix((sums[last] - sums[first]) * scale[first]).view(np.int64), pieces[first], first + start, last + start))
        start, piece = end, int(pieces[-1])
    return tuple(map(np.concatenate, zip(*out))) if out else (np.empty(0, np.int64),) * 4


def counted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix of word hashes, and how often each occurs."""
    words, codes = np.unique(rows, return_inverse=True)
    codes = codes.reshape(rows.shape).astype(np.uint64)
    # Fewer than 2^21 words are counted at a time, so three codes fit into 64 bits.
    code = codes[:, 0]
    for k in range(1, rows.shape[1]):
        code = code * np.uint64(len(words)) + codes[:, k]
    _, at, n = np.unique(code, return_index=True, return_counts=True)
    return rows[at], n


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, parted by line ends."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append(text)
        for lang, texts in held.items():
            yield lang, b"\n".join(texts)


def _runs(hashes: np.ndarray, pieces: np.ndarray, words: int) -> np.ndarray:
    """All runs of ``words`` words that lie within one piece, as rows."""
    count = max(len(hashes) - words + 1, 0)
    runs = np.column_stack([hashes[k:k + count] for k in range(words)])
    return runs[pieces[:count] == pieces[words - 1:words - 1 + count]]


def _count_rows(lang: str, rows: np.ndarray, width: int) -> pa.RecordBatch:
    found, n = counted(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(n), pa.string()), *(pa.array(found[:, k]) for k in range(width)), pa.array(n)],
        ["lang", *(f"w{k + 1}" for k in range(width)), "n"])


def _held_runs(batches: Iterator[pa.RecordBatch], width: int, take) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of ``width`` words that ``take`` picks, many texts together."""
    held: dict[str, list[np.ndarray]] = {}
    for lang, text in _texts_by_language(batches):
        hashes, pieces, _, _ = words_of(text)
        for start in range(0, len(hashes), HELD // 4):
            # Each part also has the words its last runs end with.
            part = slice(start, start + HELD // 4 + width - 1)
            held.setdefault(lang, []).append(take(_runs(hashes[part], pieces[part], width)))
            if sum(map(len, held[lang])) * width >= HELD // 2:
                yield _count_rows(lang, np.concatenate(held.pop(lang)), width)
    for lang, rows in held.items():
        yield _count_rows(lang, np.concatenate(rows), width)


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """(lang, w1, word, n): words that occur ``least`` times or more, and a row without word for all of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            hashes, _, first, last = words_of(text)
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            strings = [text[a:b].lower() for a, b in zip(first[at].tolist(), last[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(n) + 1), pa.string()), pa.array([None, *found.tolist()], pa.int64()),
                 pa.array([None, *strings], pa.binary()), pa.array([len(hashes), *n.tolist()], pa.int64())],
                ["lang", "w1", "word", "n"])

    return (docs.mapInArrow(count, "lang string, w1 long, word binary, n long")
            .groupBy("lang", "w1", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def count_pairs(docs: DataFrame, frequent: BitTable, least: int) -> DataFrame:
    """(lang, w1, w2, n): pairs of frequent words that occur ``least`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _held_runs(batches, 2, lambda runs: runs[frequent.has(runs[:, 0]) & frequent.has(runs[:, 1])])

    return (docs.mapInArrow(count, "lang string, w1 long, w2 long, n long")
            .groupBy("lang", "w1", "w2").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def count_triples(docs: DataFrame, frontier: BitTable, least: int) -> DataFrame:
    """(lang, w1, w2, w3, n): triples of the frontier that occur ``least`` times or more."""
    def take(runs: np.ndarray) -> np.ndarray:
        left, right = (runs[:, k] << 1 ^ runs[:, k + 1] for k in (0, 1))
        return runs[frontier.has(left) & frontier.has(~right) | frontier.has(left ^ _HEAD) | frontier.has(right ^ _HEAD)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _held_runs(batches, 3, take)

    return (docs.mapInArrow(count, "lang string, w1 long, w2 long, w3 long, n long")
            .groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def millionths(top: list[str], bottom: list[str]) -> Column:
    """``1000000 * top / bottom`` rounded down; exact for counts of up to 14 digits, two on each side."""
    def product(names: list[str]) -> str:
        return " * ".join(f"cast({n} as decimal(14, 0))" for n in names)

    return F.expr(f"({product(top)} * 1000000BD) div ({product(bottom)})")


def score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with l, r, score and the bounds for phrases that begin or end with them."""
    first = words.select("lang", "w1", F.col("n").alias("l"))
    second = words.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r"))
    return (pairs.withColumnRenamed("n", "a").join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
            .withColumns({"score": millionths(["a", "a"], ["l", "r"]), "begins": millionths(["a"], ["l"]),
                          "ends": millionths(["a"], ["r"])}))


def score_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """``triples`` with l, r and score by the cut with the lower score, the first of two equal ones."""
    left = pairs.select("lang", "w1", "w2", F.col("a").alias("a12"), F.col("l").alias("a1"))
    right = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23"), F.col("r").alias("a3"))
    cuts = (triples.withColumnRenamed("n", "a").join(left, ["lang", "w1", "w2"]).join(right, ["lang", "w2", "w3"])
            .withColumns({"after_one": millionths(["a", "a"], ["a1", "a23"]), "after_two": millionths(["a", "a"], ["a12", "a3"])}))
    one = F.col("after_one") <= F.col("after_two")
    return cuts.select("lang", "w1", "w2", "w3", "a", F.when(one, F.col("a1")).otherwise(F.col("a12")).alias("l"),
                       F.when(one, F.col("a23")).otherwise(F.col("a3")).alias("r"), F.least("after_one", "after_two").alias("score"))


def settled_phrases(docs: DataFrame, pairs: DataFrame, floors: DataFrame, least: int, share: int) -> DataFrame:
    """All phrases that score at least their language's floor and are not part of a longer one."""
    reached = pairs.join(floors, "lang")
    key = F.expr("shiftleft(w1, 1) ^ w2")
    frontier = BitTable.of(reached.select(F.explode(F.array(
        F.when(F.col("begins") >= F.col("floor"), key), F.when(F.col("ends") >= F.col("floor"), F.bitwise_not(key)),
        F.when(F.col("score") >= F.col("floor"), key.bitwiseXOR(F.lit(_HEAD))))).alias("key")), "key")
    triples = written(count_triples(docs, frontier, least), "phrase_triples")
    inside = (triples.select("lang", "n", F.explode(F.expr("array(struct(w1, w2), struct(w2 as w1, w3 as w2))")).alias("p"))
              .groupBy("lang", "p.w1", "p.w2").agg(F.max("n").alias("longer")))
    whole = (reached.where("score >= floor").join(inside, ["lang", "w1", "w2"], "left")
             .where(f"longer is null or 100 * longer < {share} * a"))
    grown = score_triples(triples, pairs).join(floors, "lang").where("score >= floor")
    columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
    return whole.withColumn("w3", F.lit(None).cast("long")).select(columns).unionByName(grown.select(columns))


def collocations(docs: DataFrame, limit: int = 2000, least: int = 10, share: int = 50) -> DataFrame:
    """The first ``limit`` phrases of each language by score.

    ``docs`` needs text and lang; a null lang counts as ``und``, a null text as empty.  Candidates
    are the runs of two or three words within a piece that occur at least ``least`` times.  With l
    and r occurrences of their two parts, ``a`` occurrences score 1000000 a a / (l r), rounded
    down; of the ways to part three words, the lowest score counts.  A phrase is left out if a
    longer candidate around it occurs at least ``share`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, ordered by
    score, then a, both descending, then phrase.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    counts = written(count_words(docs, least), "phrase_words")
    words, totals = counts.where("w1 is not null"), counts.where("w1 is null").select("lang", "n")
    pairs = written(score_pairs(count_pairs(docs, BitTable.of(words, "w1"), least), words), "phrase_pairs")

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    found, waiting, reach = [], totals.select("lang"), PAIRS * limit
    while True:
        last = pairs.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == reach)
        floors = written(waiting.join(last, "lang", "left").select("lang", F.coalesce("score", F.lit(0).cast("long")).alias("floor")), "phrase_floors")
        phrases = written(settled_phrases(docs, pairs, floors, least, share), "phrase_settled")
        enough = phrases.groupBy("lang").agg(F.count("*").alias("phrases"))
        floors = written(floors.join(enough, "lang", "left")
                         .withColumn("settled", F.expr(f"floor = 0 or coalesce(phrases, 0) >= {limit}")), "phrase_floors")
        found.append(phrases.join(floors.where("settled").select("lang"), "lang", "left_semi"))
        waiting = floors.where("not settled").select("lang")
        if waiting.isEmpty():
            break
        reach *= 4

    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    for k in (1, 2, 3):
        phrases = phrases.join(words.select("lang", F.col("w1").alias(f"w{k}"), F.col("word").cast("string").alias(f"s{k}")),
                               ["lang", f"w{k}"], "left")
    ranked = phrases.withColumn("phrase", F.concat_ws(" ", "s1", "s2", "s3")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= limit).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
