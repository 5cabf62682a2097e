"""Page filtering by URL: site rules first, then a weighted vocabulary of URL words.

The vocabulary is searched with one Aho-Corasick automaton in the decoded URL.  A term counts only
as a word of its own, with no letter or digit next to it; a stem may go on.  One strict term or
stem rejects a page, and so do several different soft ones, none of which is enough by itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Beginnings of words that mark adult, gambling, malware or spam sites by themselves.
STEMS = ("camgirl", "casino", "hentai", "phish", "porn", "spam", "viagra", "warez", "xxx")
#: Words that do so only as they stand.
STRICT = ("adult", "bdsm", "blackjack", "bukkake", "cialis", "escorts", "fetish", "gangbang", "keygen", "levitra", "malware", "milf",
          "nsfw", "nudes", "roulette", "serialz", "sexcam", "sexcams", "sexshop", "sextube", "spyware", "upskirt", "webcamsex", "xnxx", "xvideos")
#: Words that also occur in ordinary URLs; two different ones mark a page.
SOFT = ("ads", "adults", "babes", "bet", "bets", "betting", "bonus", "bookmaker", "cams", "cheap", "click", "crack", "cracked", "dating", "erotic",
        "escort", "free", "gambling", "girls", "hookup", "hot", "jackpot", "lottery", "loan", "loans", "naked", "nude", "odds", "payday",
        "pharmacy", "pills", "poker", "sex", "sexy", "singles", "slot", "slots", "spins", "stake", "steroids", "strip", "teens",
        "torrent", "torrents", "track", "tracker", "wager", "weightloss", "win", "winner")
STRICT_WEIGHT, SOFT_WEIGHT, REJECT_FROM = 2, 1, 2
#: Names of query parameters tell nothing about a page.
PARAMETER = re.compile(r"[?&][^?&=/]*=")


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/"),
              SiteRule("block", "example.com", "/de/"), SiteRule("allow", "org", "/fr/"))


@lru_cache(4)
def _automaton(terms: tuple[tuple[str, int, bool], ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term[0], term)
    automaton.make_automaton()
    return automaton


def url_weight(url: str, terms: tuple[tuple[str, int, bool], ...]) -> int:
    """The summed weights of the different ``terms`` in a URL: (term, weight, whether the word may go on)."""
    # Signs may be encoded twice, once by the page that links to the URL.
    url = PARAMETER.sub("?", unquote(unquote(url)).lower())
    found = {}
    for last, (term, weight, stem) in _automaton(terms).iter(url):
        first = last - len(term) + 1
        if not url[max(first - 1, 0):first].isalnum() and (stem or not url[last + 1:last + 2].isalnum()):
            found[term] = weight
    return sum(found.values())


def vocabulary_weight(url: Column, stems: tuple[str, ...] = STEMS, strict: tuple[str, ...] = STRICT,
                      soft: tuple[str, ...] = SOFT) -> Column:
    terms = (*((t, SOFT_WEIGHT, False) for t in soft), *((t, STRICT_WEIGHT, False) for t in strict),
             *((t, STRICT_WEIGHT, True) for t in stems))

    @F.arrow_udf("int")
    def weight(urls: pa.Array) -> pa.Array:
        return pa.array([url_weight(u.as_py() or "", terms) for u in urls], pa.int32())

    return weight(url)


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """Allow or block each page by its URL.

    ``pages`` needs page_id and url.  Returns for each row page_id, host (A-Z lower-cased),
    path, rule (the longest site rule that fits, else null), verdict and url_weight.  The
    rule's verdict holds; without one, the vocabulary decides.  A null URL, or one without
    ``://``, has an empty host and path and fits no rule.
    """
    url = F.coalesce("url", F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    out = pages.select(
        "page_id", url.alias("url"),
        F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                      & F.col("path").startswith(r.path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.name))]
    out = (out.withColumn("fits", F.coalesce(*fitting)).withColumn("url_weight", vocabulary_weight(F.col("url"))))
    return out.select(
        "page_id", "host", "path", F.col("fits.name").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("url_weight") >= REJECT_FROM, "block").otherwise("allow")).alias("verdict"),
        "url_weight")
