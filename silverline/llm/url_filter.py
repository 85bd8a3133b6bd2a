"""Judging web addresses by rules for hosts and paths, and by weighted words.

The most specific rule that fits decides. Without one, an automaton finds all words of a
vocabulary in one pass over the address: a single strict word rejects it, soft words only
if several different ones occur. Words count only between other characters than letters
and digits, so ``essex`` holds no ``sex``.
"""

from __future__ import annotations

import functools
from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.text import ascii_lower

#: Words of adult, gambling and piracy sites: one is enough.
STRICT = (
    "porn", "porno", "xxx", "sex", "hentai", "nude", "nudes", "milf", "escort", "escorts", "camgirls", "onlyfans",
    "casino", "casinos", "roulette", "sportsbook", "warez", "keygen", "viagra", "cialis",
)
#: Words that advertising and spam share with harmless pages: several are needed.
SOFT = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon", "crack", "deals", "dating",
    "download", "free", "gambling", "girls", "hot", "jackpot", "loan", "loans", "pills", "poker", "popup", "prize",
    "promo", "slots", "sponsor", "torrent", "track", "tracker", "tracking", "win", "winner",
)


@functools.lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...], limit: int):
    """The words with their weights; a total of ``limit`` rejects."""
    import ahocorasick

    words = ahocorasick.Automaton()
    for terms, weight in ((soft, 1), (strict, limit)):
        for term in terms:
            words.add_word(term, (term, weight))
    words.make_automaton()
    return words


def words_in(address: str, words) -> dict[str, int]:
    """The distinct words of the automaton in a lower-case address, with their weights."""
    found = {}
    for last, (term, weight) in words.iter(address):
        before, after = last - len(term), last + 1
        if (before < 0 or not address[before].isalnum()) and (after == len(address) or not address[after].isalnum()):
            found[term] = weight
    return found


def fitting_rule(host: str, path: str, rules: Mapping[str, Collection[tuple[str, str]]],
                 labels: int) -> tuple[str | None, str | None]:
    """The longest rule for the host or a parent domain whose path begins the given one, and its verdict."""
    best, size = (None, None), (-1, -1)
    parts = host.rsplit(".", labels)
    for i in range(len(parts) > labels, len(parts)):
        parent = ".".join(parts[i:])
        for start, verdict in rules.get(parent, ()):
            if path.startswith(start) and (len(parent) + len(start), len(parent)) > size:
                best, size = (parent + start, verdict), (len(parent) + len(start), len(parent))
    return best


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), *, strict: Sequence[str] = STRICT,
               soft: Sequence[str] = SOFT, soft_limit: int = 2, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Whether each page's address is allowed, and why.

    ``rules`` are ``(host, path, "allow" or "block")``, for instance
    ``("example.com", "/en/", "block")``. A rule fits its host and all subdomains if the
    address's path starts with the rule's. The longest decides; of two equally long ones
    that with the longer host. Rules and words go to every task, so they should number
    thousands, not millions.

    Returns ``id``, ``host`` (A-Z lower-cased), ``path``, ``rule`` (host and path; null if
    none fits), ``verdict`` and ``words`` (those found, sorted; in any case). Nulls and
    addresses without ``://`` have an empty host and path. Repeated rows are all judged.
    """
    known: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in rules:
        known.setdefault(host, []).append((path, verdict))
    labels = max((host.count(".") + 1 for host in known), default=1)
    terms = tuple(sorted(set(strict))), tuple(sorted(set(soft) - set(strict))), soft_limit

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = automaton(*terms)
        for batch in batches:
            rows = []
            for host, path, address in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "address"))):
                rule, verdict = fitting_rule(host, path, known, labels)
                found = words_in(address, vocabulary)
                if rule is None:
                    verdict = "block" if sum(found.values()) >= soft_limit else "allow"
                rows.append((rule, verdict, sorted(found)))
            rule, verdict, found = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path")), pa.array(rule, pa.string()),
                 pa.array(verdict, pa.string()), pa.array(found, pa.list_(pa.string()))],
                ["id", "host", "path", "rule", "verdict", "words"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda i: F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i)
    rows = pages.select(F.col(id_col).alias("id"), ascii_lower(part(1)).alias("host"), part(2).alias("path"),
                        ascii_lower(url).alias("address"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string, words array<string>")

