"""Allowing and blocking pages by patterns on their URL.

Each pattern must contain some literal tokens, such as the labels of a host.
Patterns are indexed by the token that the fewest URLs have.  A URL's own
tokens fetch the patterns that could match it, and only those are run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules are held in memory by every task, so a table of rules may not be longer.
MOST_RULES = 1_000_000

_TOKEN = re.compile(r"[a-z0-9]+")
_HOST = re.compile(r"[^:]*?://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@cache
def _compiled(pattern: str) -> re.Pattern:
    """A pattern, compiled when a URL first has its token and kept for all later ones."""
    return re.compile(pattern)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose host and path, one after the other, match ``pattern`` from the start.

    ``tokens`` are words of a-z and 0-9 that every such URL has, in lower case
    and between other characters.  Of the rules that match, the one with the
    highest ``rank`` decides.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: tuple = field(default=(0,))


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and paths that begin alike, as in ``example.org/docs/``.

    The longest such rule wins, and all of them win over patterns.
    """
    host, slash, path = site.partition("/")
    host = host.translate(_LOWER)
    begun = slash + path
    tokens = _TOKEN.findall(host) + [t[0] for t in _TOKEN.finditer(begun.translate(_LOWER)) if t.end() < len(begun)]
    pattern = rf"(?:[^/]*\.)?{re.escape(host)}(?=/|\Z){re.escape(begun)}"
    return UrlRule(site, verdict, pattern, tuple(tokens), (1, len(site)))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for URLs that have ``word`` between other characters than a-z and 0-9."""
    return UrlRule(word, verdict, rf"(?ais)(?:.*[^a-z0-9])?{re.escape(word)}(?![a-z0-9])", tuple(_TOKEN.findall(word.translate(_LOWER))))


#: Words that mark pages without running text, or with text that nobody wants.
UNWANTED_WORDS = """
    casino poker betting gambling roulette jackpot porn porno xxx hentai milf camgirls escort escorts
    viagra cialis levitra tramadol pills replica payday torrent torrents warez keygen cracked
    login logout signin signup captcha unsubscribe checkout cart wishlist
"""


def unwanted_pages() -> list[UrlRule]:
    return [word_rule(word) for word in UNWANTED_WORDS.split()]


def read_rules(table: DataFrame) -> list[UrlRule]:
    """Rules from a table with the columns ``site``, ``word`` and ``verdict``, of which each row fills one of the first two.

    Repeated rows count once, and of two verdicts for one site or word, block
    wins over allow.  Rows without a verdict, or with both or none of
    site and word, are an error, and so are more than MOST_RULES rows.
    """
    rows = table.select("site", "word", "verdict").distinct().limit(MOST_RULES + 1).collect()
    if len(rows) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} URL rules")
    odd = [r for r in rows if not r["verdict"] or bool(r["site"]) == bool(r["word"])]
    if odd:
        raise ValueError(f"URL rules need a verdict and either a site or a word: {odd[:5]}")
    return [site_rule(r["site"], r["verdict"]) if r["site"] else word_rule(r["word"], r["verdict"]) for r in rows]


def _token_counts(urls: DataFrame, url: str, tokens: set[str]) -> dict[str, int]:
    """How many URLs have each of the rules' tokens."""
    own = urls.select(F.explode(F.array_distinct(F.split(F.lower(F.col(url)), "[^a-z0-9]+"))).alias("token"))
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    counts = own.join(F.broadcast(wanted), "token").groupBy("token").count()
    return {r["token"]: r["count"] for r in counts.collect()}


def index_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; those without a token stand under the empty one and always run."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``site``: the URL's host and path, the rule that decided, and the verdict.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, in lower case; the path goes on up to ``?``, ``#`` or the end.  Both are
    empty for a URL that is NULL or has no ``://``.  Where no rule matches,
    ``rule`` is NULL and the verdict is ``otherwise``.  A column named ``site``
    is replaced.  The rules are configuration: they are held in memory by each
    task, and the driver counts one number for each of their tokens.
    """
    tokens = {t for rule in rules for t in rule.tokens}
    counts = _token_counts(pages, url, tokens) if tokens else {}
    index = pages.sparkSession.sparkContext.broadcast(index_rules(rules, counts))

    def judge(urls: pa.Array) -> pa.Array:
        by_token, out = index.value, []
        for text in urls.to_pylist():
            at = (text or "").find("://")
            found = _HOST.match(text[at:]) if at >= 0 else None
            host, path = (found[1].translate(_LOWER), found[2]) if found else ("", "")
            target = host + path
            candidates = [r for t in {"", *_TOKEN.findall(target.translate(_LOWER))} for r in by_token.get(t, ())]
            best = max((r for r in candidates if _compiled(r.pattern).match(target)), key=lambda r: (r.rank, r.name, r.verdict), default=None)
            out.append((host, path, best and best.name, best.verdict if best else otherwise))
        columns = zip(*out) if out else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict"])

    return pages.withColumn("site", F.arrow_udf(judge, "host string, path string, rule string, verdict string")(url))
