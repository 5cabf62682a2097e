"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes.  A byte costs as many bits as
the longest known context gives it; where the context has not seen it, an escape is paid and
the next shorter context asked.  The statistics are frozen after learning, so the costs of all
counted strings are worked out once, and a text's code length is a sum of look-ups.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import held_out, written

#: Bytes of text counted or scored at once.
PIECE = 1 << 20
UNKNOWN = "und"
#: Numbers say nothing about the language, so all digits count as one.
_DIGITS = bytes.maketrans(b"123456789", b"0" * 9)


def four_bytes(text: bytes) -> Iterator[np.ndarray]:
    """Each byte of a text with the three before it, as numbers; a text follows three newlines."""
    padded = b"\n\n\n" + text.translate(_DIGITS)
    for start in range(0, len(text), PIECE):
        b = np.frombuffer(padded, np.uint8, min(PIECE, len(text) - start) + 3, start).astype(np.uint32)
        yield b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def count_strings(rows: DataFrame) -> DataFrame:
    """(lang, string, n): how often each four-byte string occurs in the texts of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: (np.empty(0, np.uint32), np.empty(0, np.int64)))
        waiting, held = defaultdict(list), defaultdict(int)

        def add(lang: str) -> None:
            old, old_n = totals[lang]
            new, new_n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            both, place = np.unique(np.concatenate([old, new]), return_inverse=True)
            totals[lang] = both, np.bincount(place, np.concatenate([old_n, new_n])).astype(np.int64)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for strings in four_bytes(text.as_py().encode()):
                    waiting[lang].append(strings)
                    held[lang] += len(strings)
                    if held[lang] > PIECE:
                        held[lang] = 0
                        add(lang)
        for lang in list(waiting):
            add(lang)
        for lang, (strings, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(strings.astype(np.int64)), pa.array(n)],
                ["lang", "string", "n"])

    return (rows.select("lang", "text").mapInArrow(count, "lang string, string long, n long")
            .groupBy("lang", "string").agg(F.sum("n").alias("n")))


@dataclass
class ByteCosts:
    """What each byte costs in one language after the bytes before it.

    ``seen`` has, for contexts of three bytes down to none, the sorted strings of context and byte
    with their bits, and the sorted contexts with the bits of an escape from them.
    """

    seen: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def learn(cls, strings: np.ndarray, n: np.ndarray) -> "ByteCosts":
        """From the distinct four-byte strings of a language and how often each occurs."""
        order = np.argsort(strings)
        strings, n = strings[order], n[order]
        seen = []
        for length in (3, 2, 1, 0):
            contexts, place = np.unique(strings >> 8, return_inverse=True)
            kinds = np.bincount(place)
            total = np.bincount(place, n) + kinds
            seen.append((strings.astype(np.uint32), np.log2(total[place] / n).astype(np.float32),
                         contexts.astype(np.uint32), np.log2(total / kinds).astype(np.float32)))
            # Without the first byte of their context, strings fall together.
            strings, place = np.unique(strings & (1 << 8 * length) - 1, return_inverse=True)
            n = np.bincount(place, n)
        return cls(seen)

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """The bits of the last byte of each four-byte string."""
        out = np.zeros(len(strings))
        left = np.arange(len(strings))
        for length, (known, bits, contexts, escapes) in zip((3, 2, 1, 0), self.seen):
            place, found = _find(known, strings)
            out[left[found]] += bits[place[found]]
            left, strings = left[~found], strings[~found]
            place, found = _find(contexts, strings >> np.uint32(8))
            out[left[found]] += escapes[place[found]]
            strings = strings & np.uint32((1 << 8 * length) - 1)
        out[left] += 8  # never seen: any of 256 bytes
        return out


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted array, and whether it is there."""
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return place, known[place] == values


@dataclass
class LanguageModel:
    """The costs of bytes in every language, with all contexts that were counted."""

    costs: dict[str, ByteCosts]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """The bits that each language (column) takes to code each whole text (row)."""
        total = np.zeros((len(texts), len(self.costs)))
        waiting, owners = [], []

        def add() -> None:
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            strings, place = np.unique(np.concatenate(waiting), return_inverse=True)
            for i, costs in enumerate(self.costs.values()):
                np.add.at(total[:, i], owners, np.add.reduceat(costs.bits(strings)[place], starts))
            waiting.clear()
            owners.clear()

        held = 0
        for i, text in enumerate(texts):
            for strings in four_bytes(text):
                waiting.append(strings)
                owners.append(i)
                held += len(strings)
                if held >= PIECE:
                    add()
                    held = 0
        if waiting:
            add()
        return total

    def classify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability if all were equally frequent."""
        languages, lengths = list(self.costs), self.code_lengths(texts)
        best = lengths.argmin(1)
        ahead = lengths[np.arange(len(texts)), best][:, None] - lengths
        scores = 1 / np.exp2(np.maximum(ahead, -1000)).sum(1)
        return [(languages[i], score) for i, score in zip(best, scores.tolist())]


def learn_languages(rows: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``rows`` (lang, text); None if there is no text."""
    counts = written(count_strings(rows.where("lang is not null and length(text) > 0")), "language_counts")
    costs = {}
    for lang in sorted(r.lang for r in counts.select("lang").distinct().collect()):
        own = counts.where(F.col("lang") == lang).select("string", "n").toArrow()
        costs[lang] = ByteCosts.learn(own["string"].to_numpy(), own["n"].to_numpy())
    return LanguageModel(costs) if costs else None


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score: the likeliest language of each whole text.

    Texts that are null or have no letter get ``und`` and 0, as do all without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        found = [(UNKNOWN, 0.0)] * len(texts)
        if model:
            lettered = [i for i, t in enumerate(texts) if t.is_valid and any(map(str.isalpha, t.as_py()))]
            for i, answer in zip(lettered, model.classify([texts[i].as_py().encode() for i in lettered])):
                found[i] = answer
        return pa.array([{"lang": lang, "score": score} for lang, score in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return (docs.withColumn("_prediction", predict.asNondeterministic()("text"))
            .withColumns({"lang_pred": F.col("_prediction.lang"), "score": F.col("_prediction.score")}).drop("_prediction"))


def identify_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Learn from the documents with a language outside the held-out fold, and predict all.

    ``docs`` needs doc_id, text and lang.  Returns for each of its rows doc_id, held_out,
    lang_pred (a learnt value, or ``und`` for texts without letters) and score.
    """
    marked = docs.select("doc_id", "text", "lang", held_out("doc_id", folds, fold).alias("held_out"))
    model = learn_languages(marked.where("not held_out"))
    return predict_languages(marked, model).select("doc_id", "held_out", "lang_pred", "score")
