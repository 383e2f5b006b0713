"""Allowing and blocking web pages by URL: site rules first, then a weighted vocabulary.

*Rules* name a host and the start of a path, such as ``example.org/es/``. A rule holds for its
host and all subdomains; the longest fitting rule decides.

*Vocabulary.* An Aho-Corasick automaton finds all terms of the URL in one pass. A hit counts only
between boundaries, so ``bet`` is not found in ``alphabet``. One strict term rejects the page;
soft terms, harmless alone, reject it when several different ones meet.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.words import with_text_columns

STRICT_TERMS = (
    "camgirls", "casino", "casinos", "erotic", "escort", "escorts", "gambling", "hentai", "malware", "milf",
    "nude", "nudes", "onlinecasino", "payday", "phishing", "poker", "porn", "porno", "roulette", "sex", "slots",
    "viagra", "warez", "xxx",
)
SOFT_TERMS = (
    "ad", "ads", "adult", "affiliate", "banner", "bet", "bets", "betting", "bonus", "cheap", "clicks", "coupon",
    "crack", "cracked", "dating", "deals", "discount", "free", "hot", "jackpot", "keygen", "loan", "loans", "meds",
    "pharma", "pharmacy", "pills", "popup", "prize", "promo", "replica", "serial", "spam", "spy", "torrent", "track",
    "tracker", "tracking", "win", "winner",
)
DISTINCT_SOFT_TERMS = 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case; empty without it."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _terms(strict: tuple[str, ...], soft: tuple[str, ...], column: pa.Array) -> list[pa.Array]:
    import ahocorasick

    finder = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (2, strict)):
        for term in terms:
            finder.add_word(term.lower(), (len(term), weight, term.lower()))
    finder.make_automaton()
    found: tuple[list, list] = ([], [])
    for url in column.to_pylist():
        text = (url or "").lower()
        hits = {
            (weight, term)
            for end, (size, weight, term) in finder.iter(text)
            if not text[end + 1 : end + 2].isalnum() and not (end >= size and text[end - size].isalnum())
        }
        for weight, terms in ((2, found[0]), (1, found[1])):
            terms.append(sorted(term for w, term in hits if w == weight))
    return [pa.array(terms, type=pa.list_(pa.string())) for terms in found]


def with_url_verdicts(
    pages: DataFrame,
    rules: dict[str, str],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    distinct_soft: int = DISTINCT_SOFT_TERMS,
    url_col: str = "url",
) -> DataFrame:
    """Adds host, path, rule (null if none fits), verdict, strict_terms and soft_terms.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; they become part of the plan, so keep
    them to some hundreds. A null URL, or one without ``://``, has an empty host and path; its
    terms still count. Existing columns with the new names are replaced.
    """
    texts = T.ArrayType(T.StringType())
    fields = [T.StructField("strict_terms", texts), T.StructField("soft_terms", texts)]
    made = with_text_columns(pages, url_col, fields, partial(_terms, tuple(strict), tuple(soft)))
    made = made.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    rule = F.lit(None).cast("string")
    verdict = F.when((F.size("strict_terms") > 0) | (F.size("soft_terms") >= distinct_soft), "block").otherwise("allow")
    for text in sorted(rules, key=len):  # the longest is tried first
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, rules[text]).otherwise(verdict)
    return made.withColumns({"rule": rule, "verdict": verdict})
