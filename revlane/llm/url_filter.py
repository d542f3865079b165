"""Judge web addresses by rules for sites, and by a vocabulary of unwanted terms.

A rule names a site, with all its subdomains, and the beginning of a path; the longest rule
that fits decides.  Other addresses are searched for the vocabulary, all terms at once, by an
Aho-Corasick automaton.  A term counts where it stands on its own, so ``essex`` does not hold
``sex``.  One strict term is enough to block an address, of the soft ones it takes several.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.llm.texts import map_texts

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for the paths of a site that begin with ``path``."""

    verdict: str
    site: str
    path: str = "/"


#: Terms that are hardly ever part of a harmless address: pornography, pirated software, pill spam.
STRICT_TERMS = (
    "camgirls", "cialis", "escorts", "hentai", "keygen", "milf", "porn", "porno", "pornstar", "viagra", "warez", "xxx",
)
#: Terms that are harmless alone, but tell of adult, gambling or spam sites in company.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "casino", "cheap", "crack", "dating", "erotic", "girls", "hot", "jackpot", "loans",
    "naked", "nude", "payday", "pills", "poker", "replica", "serial", "sex", "sexy", "singles", "slots", "torrent", "webcam",
)
#: Distinct soft terms that block an address.
SOFT_LIMIT = 2

_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether neither neighbour of ``text[start:end]`` is a letter or digit; non-ASCII characters count as letters."""
    return not any(c > "\x7f" or c.isalnum() for c in text[max(start - 1, 0) : start] + text[end : end + 1])


def url_judge(rules: Iterable[Rule], strict: Iterable[str], soft: Iterable[str], soft_limit: int) -> Callable[[str | None], tuple]:
    """A function from an address to (host, path, rule, verdict, strict terms, soft terms)."""
    sites: dict[str, list[Rule]] = {}
    for rule in sorted(rules, key=lambda r: (-len(r.site) - len(r.path), -len(r.site))):
        sites.setdefault(rule.site.lower(), []).append(rule)
    terms = ahocorasick.Automaton()
    for kind, words in enumerate((soft, strict)):
        for word in words:
            terms.add_word(word, (kind, word))
    if len(terms):
        terms.make_automaton()

    def judge(url: str | None) -> tuple:
        url = url or ""
        parts = _ADDRESS.search(url)
        host, path = (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")
        plain = unquote(url).translate(_LOWER)
        found: tuple[set, set] = (set(), set())
        for end, (kind, word) in terms.iter(plain) if len(terms) else ():
            if _stands_alone(plain, end + 1 - len(word), end + 1):
                found[kind].add(word)
        fits, site = [], host
        while site:
            fits += [rule for rule in sites.get(site, ()) if path.startswith(rule.path)][:1]
            site = site.partition(".")[2]
        if fits:
            best = max(fits, key=lambda r: (len(r.site) + len(r.path), len(r.site)))
            return host, path, best.site + best.path, best.verdict, len(found[1]), len(found[0])
        bad = bool(found[1]) or len(found[0]) >= soft_limit
        return host, path, None, BLOCK if bad else ALLOW, len(found[1]), len(found[0])

    return judge


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Allow or block every address.

    Returns ``key``, ``host`` (between ``://`` and the path, ASCII letters in lower case),
    ``path`` (without query and fragment), ``rule`` (site and path of the rule that decided,
    null if none fits), ``verdict``, and how many distinct ``strict`` and ``soft`` terms the
    address holds, percent codes read.  Terms are given in lower case.  Where two rules are equally
    long, the one with the longer site decides.  A null address, or one without ``://``, has
    an empty host and path, and no rule fits it.  Repeated rows are judged one by one; other columns are
    ignored, so the pages themselves are never read.

    Rules and terms are settings: they are sent to every task, so they must fit its memory.
    """
    rules, strict, soft = list(rules), list(strict), list(soft)
    names = ("host", "path", "rule", "verdict", "strict", "soft")
    kinds = [("string", pa.string())] * 4 + [("bigint", pa.int64())] * 2

    def prepare():
        judge = url_judge(rules, strict, soft, soft_limit)
        return lambda urls: dict(zip(names, zip(*map(judge, urls))))

    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"))
    return map_texts(rows, "url", dict(zip(names, kinds)), prepare).withColumnRenamed("key", key)
