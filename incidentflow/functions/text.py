"""The index text analyzers, as array expressions.

Words are the maximal matches of WORD_PATTERN in the lower-cased text.  Four fields
additionally drop English stop words; the rest keep every token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentflow.schema import STOPWORD_TEXT_FIELDS

# A word: letters, digits and underscores, with inner apostrophes or dots.
WORD_PATTERN = r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*"

# The 33 English stop words of the standard analyzer list.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in",
    "into", "is", "it", "no", "not", "of", "on", "or", "such", "that", "the",
    "their", "then", "there", "these", "they", "this", "to", "was", "will", "with",
]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str) -> Column:
    """Lower-cased word tokens in order, repeats kept; NULL stays NULL."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def drop_stop_words(tokens: Column) -> Column:
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def tokenize_stopwords(c: Column | str) -> Column:
    """tokenize() without the English stop words."""
    return drop_stop_words(tokenize(c))


def analyze(field: str, c: Column | str | None = None) -> Column:
    """Tokens of ``c`` under the analyzer of index field ``field``."""
    c = field if c is None else c
    return tokenize_stopwords(c) if field in STOPWORD_TEXT_FIELDS else tokenize(c)
