"""Licences of files: by their own notices, else from the nearest licence file above them.

Every run of words of a file, across line breaks, is compared with short notice templates by
TF-IDF cosine, with document frequencies counted over all files.  An SPDX tag names its licence
itself.  A file named like a licence file speaks for its directory.  Files without a notice take
the licence of the closest directory above them that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.frames import written

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
#: What Creative Commons licences ask for, as their identifiers and their names have it.
_CC = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
       "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
#: Notices by SPDX identifier, each with the words that tell it from notices of other licences.
TEMPLATES = (
    *((f"CC-{short.upper()}-4.0", f"Licensed under CC {short.upper()} 4.0", f"cc {short} 4") for short in _CC),
    *((f"CC-{short.upper()}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License",
       f"commons {name.lower()} 4") for short, name in _CC.items()),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("Apache-2.0", "Licensed under Apache 2.0", "licensed apache"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at", "apache license"),
    ("MIT", "Released under the MIT License", "mit license"),
    ("MIT", "Licensed under MIT", "licensed mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    # The third clause follows the other two, so it decides.
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission", "neither endorse promote"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License", "bsd 2-clause"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "bsd 3-clause"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "permission fee granted"),
    ("ISC", "Licensed under the ISC License", "isc license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain", "unencumbered public domain"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3", "gnu license 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2", "gnu license 2"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License", "gnu license"),  # no version named
    ("GPL-3.0-or-later", _GNU.format("General Public License", 3), "gnu license 3"),
    ("GPL-2.0-or-later", _GNU.format("General Public License", 2), "gnu license 2"),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3", "lesser 3"),
    ("LGPL-2.1-only", "Licensed under the GNU Lesser General Public License, version 2.1", "lesser 2.1"),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", 3), "lesser 3"),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", 2.1), "lesser 2.1"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3", "affero 3"),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", 3), "affero 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0", "mozilla license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla license"),
    ("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla license"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0", "public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0", "cc0"),
    ("proprietary", "All rights reserved", "rights reserved"),
)
LICENSE_FILE = r"(?i)(^|/)(LICEN[CS]E|COPYING|NOTICE)(\.[a-z]+)?$"
LEAST_COSINE = 0.7
#: A notice that says what a work is not licensed under, up to the end of its clause.
_NEGATED = re.compile(r"\b(?:not|never|nor|isn't|aren't|wasn't)\s+(?:\w+\s+){0,2}?(?:licensed|released|distributed|dedicated|covered|available)\b"
                      r"(?:[^.,;\n]|\.(?=\d)|\n(?!\n))*")
_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: What versions are written with or without: v3 and 3.0 are 3.
_VERSION = r"v(?<![a-z0-9]v)(?=[0-9])|\.0(?<=[0-9]\.0)(?!\.?[0-9])"
_ID = r"\(*[a-z0-9](?:[\w.:+-]*[\w+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I | re.A)


def _lower(text: str) -> str:
    return text.lower().replace("licence", "license")


def notice_words(text: str) -> list[str]:
    return re.findall(_WORD, re.sub(_VERSION, "", _lower(text)))


class NoticeMatcher:
    """Cosines of runs of words with the templates, given how rare the templates' words are."""

    def __init__(self, files: int, frequency: dict[str, int]):
        self.rarity = {w: 1 + math.log((1 + files) / (1 + frequency.get(w, 0)))
                       for _, text, _ in TEMPLATES for w in notice_words(text)}
        self.templates = [(name, set(telling.split()), len(notice_words(text)), *self.vector(notice_words(text)))
                          for name, text, telling in TEMPLATES]

    def vector(self, words: list[str]) -> tuple[dict[str, float], float]:
        """A unit vector of word weights and its length before; words outside the templates weigh as common ones."""
        weights = {w: n * self.rarity.get(w, 1.0) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / norm for w, x in weights.items()}, norm

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence of a text and the cosine of its notice.

        An SPDX tag comes first, then the notice that has most of a template's weight: a full
        header says more than the short notice in it, or than the reserved rights above it.
        """
        if tag := _SPDX.search(text):
            return tag[1] if "(" in tag[1] else tag[1].rstrip(")"), 1.0
        lower = _lower(text)
        near = [t for t in self.templates if all(w in lower for w in t[1])]
        words = notice_words(_NEGATED.sub(" ", lower)) if near else []
        present = set(words)
        found, most = (None, 0.0), 0.0
        for name, telling, length, template, norm in near:
            if telling <= present:
                # No cosine is above the root of the squared weights of the template's words that are there.
                reach = np.cumsum([0.0, *(template.get(w, 0.0) ** 2 for w in words)])
                size = min(length, len(words))
                for start in np.flatnonzero(reach[size:] - reach[:-size] >= LEAST_COSINE ** 2 - 1e-9):
                    run = self.vector(words[start:start + size])[0]
                    cosine = sum(x * run.get(w, 0.0) for w, x in template.items())
                    if cosine >= LEAST_COSINE and cosine * norm > most + 1e-9 and telling <= run.keys():
                        found, most = (name, min(cosine, 1.0)), cosine * norm
        return found


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of each file.

    ``files`` needs doc_id, path (with ``/`` between directories) and text.  Returns for each
    row doc_id, path, license (an SPDX identifier or expression, ``proprietary``, or null), found (``notice``,
    ``directory`` or null), cosine (of the notice that decided) and license_dir (the directory
    it was taken from).  A null path has no directories; a null text has no notice.  Of several
    licence files in a directory, the most similar to its template speaks, then the first by name.
    """
    words = sorted({w for _, text, _ in TEMPLATES for w in notice_words(text)})
    lower = F.regexp_replace(F.replace(F.lower("text"), F.lit("licence"), F.lit("license")), _VERSION, "")
    present = F.array_intersect(F.regexp_extract_all(lower, F.lit(f"({_WORD})")), F.array(*map(F.lit, words)))
    frequency = {r.word: r.n for r in files.select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n")).collect()}  # one row for each template word
    matcher = NoticeMatcher(frequency.get("", 0), frequency)

    @F.arrow_udf("struct<license: string, cosine: double>")
    def notice(texts: pa.Array) -> pa.Array:
        found = [matcher.best(t.as_py() or "") for t in texts]
        return pa.array([{"license": name, "cosine": cosine} for name, cosine in found],
                        pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    seen = written(files.select("doc_id", "path", notice("text").alias("own")).select(
        "doc_id", "path", "own.*", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir")), "file_notices")
    speaking = (seen.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy("dir")
                .agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", F.length("path") * -1, "license")).alias("above"))
                .withColumnRenamed("dir", "ancestor"))
    # Each directory with all that lie above it, itself first; "" is the top.
    steps = F.expr("transform(sequence(0, size(split(dir, '/'))), n -> array_join(slice(split(dir, '/'), 1, n), '/'))")
    nearest = (seen.where("license is null").select("dir").distinct()
               .select("dir", F.explode(F.array_distinct(steps)).alias("ancestor")).join(speaking, "ancestor")
               .groupBy("dir").agg(F.max_by(F.struct("above", "ancestor"), F.length("ancestor")).alias("nearest")))
    from_above = F.col("license").isNull() & F.col("nearest").isNotNull()
    return seen.join(nearest, "dir", "left").select(
        "doc_id", "path", F.coalesce("license", "nearest.above.license").alias("license"),
        F.when(F.col("license").isNotNull(), "notice").when(from_above, "directory").alias("found"),
        F.when(from_above, F.col("nearest.above.cosine")).otherwise(F.when(F.col("license").isNotNull(), F.col("cosine"))).alias("cosine"),
        F.when(from_above, F.col("nearest.ancestor")).otherwise(F.when(F.col("license").isNotNull(), F.col("dir"))).alias("license_dir"))
