"""Text quality by positive-unlabelled learning.

Only trusted good documents have labels; all other text is unlabelled and holds an estimated
share of good documents.  The classifier minimises the non-negative unbiased risk of that
setting.  With squared loss and a linear score, this risk depends on the data only through
second moments of the features, so every document takes part in the fit while the driver sees
two small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import fixed_width, held_out, without_ids, written
from incidentflow.llm.shingles import word_hashes

#: Signs whose share of a text says something about it; each group counts as one.
SIGN_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",",
               "!", "?", "|", "#$%&*+=@^~", "()[]{}<>/\\", "'\"-_:;", "\n")
#: A share counts in full from these values on; below, in proportion.
FULL_AT = (0.01, 0.05, 0.25, 1.0)
FEATURES = 1 + len(FULL_AT) * (len(SIGN_GROUPS) + 3)
#: Words among which repeated ones are counted, so that long texts compare with short ones.
WINDOW = 200
ACCEPT_FROM = 0.3
#: The weakest penalty on squared weights, and how far the risk may fall below zero.
FIRST_PENALTY, TOLERANCE = 1e-3, 0.01

_GROUPS = np.zeros((256, len(SIGN_GROUPS)))
for _i, _signs in enumerate(SIGN_GROUPS):
    _GROUPS[list(_signs.encode()), _i] = 1


def repeated_share(words: np.ndarray) -> float:
    """The share of words that stand earlier in the same ``WINDOW`` words, as the mean over all such windows."""
    width = min(WINDOW, len(words))
    last = len(words) - width  # where the last window starts
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, at = order[:-1][same], order[1:][same]
    # A word repeats the one before it in each window that holds both.
    windows = np.minimum(before, last) - np.maximum(at - width + 1, 0) + 1
    return float(np.maximum(windows, 0).sum() / (width * (last + 1)))


def text_features(text: bytes) -> np.ndarray:
    """Shares of signs, repeated words and word lengths; an empty text has only the constant."""
    out = np.zeros(FEATURES, np.float32)
    out[0] = 1
    words = word_hashes(text)
    if len(words):
        signs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUPS / len(text)
        again = np.count_nonzero(words[1:] == words[:-1]) / len(words)
        shares = np.array([*signs, again, repeated_share(words), len(words) / len(text)])
        out[1:] = np.minimum(shares[:, None] / np.array(FULL_AT), 1).ravel()
    return out


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) for each document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features((t.as_py() or "").encode()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary())], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, features binary")


def second_moments(rows: DataFrame) -> np.ndarray:
    """The mean of ``x x'`` over the features of all rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES))
        for batch in batches:
            if batch.num_rows:
                x = fixed_width(batch.column(0), np.float32).astype(float)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (rows.select("features").mapInArrow(add_up, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(FEATURES * FEATURES)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    # The constant feature counts the rows.
    return total.reshape(FEATURES, FEATURES) / max(total[0], 1)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk, given second moments and the class prior.

    The risk of calling unlabelled text bad, less what good text adds to it, cannot truly be
    negative.  Where a fit makes it so by more than ``TOLERANCE``, it follows chance in the good
    texts, and a stronger penalty on the weights is taken.
    """
    constant = np.eye(FEATURES)[0]
    bad = unlabelled - prior * good
    penalty = FIRST_PENALTY
    while True:
        free = penalty * np.diag(1 - constant) + 1e-9 * np.eye(FEATURES)
        weights = np.linalg.solve(unlabelled + free, 2 * prior * good[0] - unlabelled[0])
        score = weights + constant  # of 1 + w'x, as x starts with 1
        if score @ bad @ score / 4 >= -TOLERANCE or penalty > 1:
            return weights
        penalty *= 2


def learn_quality(measured: DataFrame, labels: DataFrame, folds: int, fold: int) -> np.ndarray:
    """Weights learnt from measured documents outside the held-out fold and their good labels."""
    learnt = measured.where("not held_out")
    known = labels.where("quality is not null").select("doc_id", "quality").distinct()
    known = known.where(~held_out("doc_id", folds, fold))
    prior = known.agg(F.avg("quality")).first()[0]
    good = second_moments(learnt.join(known.where("quality = 1"), "doc_id"))
    return fit(good, second_moments(learnt), 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """The probability that each document is good, learnt from ``labels`` (doc_id, quality).

    ``docs`` needs doc_id and text.  Returns for each of its rows doc_id, held_out, score and
    predicted (1 from a score of 0.3 on).  Documents of the held-out fold take no part in
    learning.  The share of good documents is taken from the labels outside that fold, or as
    one half without any.  Null labels are left out, and empty texts share one score.
    """
    measured = written(features(docs).withColumn("held_out", held_out("doc_id", folds, fold)), "quality_features")
    weights = learn_quality(measured, labels, folds, fold)

    def likelihood(x: pa.Array) -> pa.Array:
        return pa.array(np.clip((1 + fixed_width(x, np.float32).astype(float) @ weights) / 2, 0, 1))

    score = F.arrow_udf(likelihood, "double").asNondeterministic()
    return measured.select("doc_id", "held_out", score("features").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` predicts to be good.

    Of rows that repeat a doc_id, all go if one is rejected.  Rows without one stay.
    """
    rejected = score_quality(docs, labels, folds, fold).where("predicted = 0 and doc_id is not null")
    return without_ids(docs, written(rejected.select("doc_id").distinct(), "quality_rejected"))
