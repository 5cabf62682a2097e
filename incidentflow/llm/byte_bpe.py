"""Byte-level BPE over whole texts, with character offsets, and exact decoding.

The vocabulary writes each byte as one visible character.  Encoding splits
the texts of an Arrow batch into words, maps their bytes to those characters and has the
tokenizers library merge them; decoding looks the characters of each token up in the reversed
byte table and joins the bytes before reading them as UTF-8, so characters that were split
between tokens come back whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Characters split into words at once.
PIECE = 1 << 16
#: What the vocabulary merges separately: a contraction, or letters, digits or other signs with
#: the space before them, or white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space between two other characters always starts a new word of the split pattern.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Words whose tokens a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 200_000, 40


def vocabulary(path: str | None = None) -> str:
    """The tokenizer file's JSON: ``path``, or byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_table() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordCoder:
    """The merges of a tokenizer file, applied to single words in their byte characters."""

    def __init__(self, spec: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        table = byte_table()
        characters = {b: c for c, b in table.items()}
        self.characters = [characters[b] for b in range(256)]
        self.model = tokenizer.model
        self.words = regex.compile(SPLIT)
        token = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.bytes = pa.array([bytes(map(table.__getitem__, token[i])) for i in range(len(token))], pa.binary())
        self.known: dict[str, bytes] = {}

    def tokens(self, word: str) -> list:
        """The word's tokens; each has a character for every byte it covers."""
        return self.model.tokenize("".join(map(self.characters.__getitem__, word.encode())))

    def ids(self, text: str) -> bytes:
        """The text's token ids as 32-bit integers."""
        words = self.words.findall(text)
        coded = list(map(self.known.get, words))
        if None in coded:
            coded = [self.new_ids(w) if c is None else c for w, c in zip(words, coded)]
        return b"".join(coded)

    def new_ids(self, word: str) -> bytes:
        """The ids of a word that may not have come up before, remembered if it is short."""
        found = self.known.get(word)
        if found is None:
            found = np.array([t.id for t in self.tokens(word)], np.int32).tobytes()
            if len(word) <= REMEMBERED_CHARS:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = found
        return found


@lru_cache(1)
def _coder(spec: str) -> WordCoder:
    return WordCoder(spec)


def pieces(text: str) -> Iterator[tuple[int, str]]:
    """Cut a long text where words end, so that its pieces encode as the whole does."""
    start = 0
    while len(text) - start > PIECE:
        cut = _CUT.search(text, start + PIECE)
        if not cut:
            break
        yield start, text[start:cut.start()]
        start = cut.start()
    yield start, text[start:]


def text_ids(coder: WordCoder, text: str) -> bytes:
    """The token ids of a text as 32-bit integers."""
    return b"".join(coder.ids(piece) for _, piece in pieces(text))


def text_tokens(coder: WordCoder, text: str) -> Iterator[dict]:
    """Each token of a text with the characters it covers."""
    for at, piece in pieces(text):
        for word in coder.words.finditer(piece):
            owner = [i for i, c in enumerate(word[0], at + word.start()) for _ in c.encode()]
            first = 0
            for token in coder.tokens(word[0]):
                end = first + len(token.value)
                yield {"id": token.id, "start": owner[first], "end": owner[end - 1] + 1}
                first = end


def encode(text: Column, spec: str) -> Column:
    """The token ids of each text, as array<int>; none for a null or empty one.

    ``spec`` is the tokenizer's JSON, which travels with the function, so executors need no
    copy of the file.
    """
    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        coder = _coder(spec)
        coded = [text_ids(coder, t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(coded), np.int32))

    # Spark repeats a deterministic function for each use of its result.
    return ids.asNondeterministic()(text)


def encode_with_offsets(text: Column, spec: str) -> Column:
    """Each token as a struct of its id and the characters [start, end) that it covers.

    Tokens that hold parts of one character all cover that character.
    """
    @arrow_udf("array<struct<id: int, start: int, end: int>>")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([list(text_tokens(_coder(spec), t.as_py() or "")) for t in texts],
                        pa.list_(pa.struct([("id", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))

    return tokens(text)


def decode(ids: Column, spec: str) -> Column:
    """The bytes that each array of token ids stands for; null ids give null."""
    @arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        joined = _coder(spec).bytes.take(lists.values)
        ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1][lists.offsets.to_numpy()]
        whole = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), joined.buffers()[2]])
        return pc.if_else(lists.is_valid(), whole, None)

    return data(ids)
