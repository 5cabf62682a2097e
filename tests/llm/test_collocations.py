"""Collocations against a version that counts every phrase.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from incidentflow.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_all(docs, limit, least=10, share=50):
    seen, out = defaultdict(Counter), []
    for lang, text in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                seen["und" if lang is None else lang].update(zip(*(words[i:] for i in range(k))))
    for lang, f in seen.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    covered[part] = max(covered[part], a)
        rows = []
        for p, a in candidates.items():
            if 100 * covered[p] < share * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def invented(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcÉé'", k=rng.randint(1, 3))) for _ in range(120)]
    phrases = [" ".join(rng.choices(words, k=rng.randint(2, 5))) for _ in range(30)]
    docs = []
    for i in range(300):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".", "\x0b", "  ", " "]) for p in parts)
        docs.append((rng.choice(["en", "en", "en", "fr", None, ""]), text if i % 3 else text.upper()))
    return docs + [("en", None), (None, ""), ("de", "one two"), ("en", "the same " * 40000), ("xx", " .,; ")]


@pytest.mark.parametrize("limit", [3, 40, 2000])
def test_phrases_match_counting_everything(spark, limit):
    docs = invented(limit)
    frame = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in docs], "lang string, text string, n int, phrase string")
    got = sorted(tuple(r) for r in collocations(frame.repartition(4), limit=limit).collect())
    assert got == count_all(docs, limit)


def test_scores_stay_exact_when_products_pass_64_bits(spark):
    from incidentflow.llm.collocations import millionths
    a, left, right = 9_999_999_999_999, 99_999_999_999_989, 10_000_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(millionths(["a", "a"], ["l", "r"])).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
