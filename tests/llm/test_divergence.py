"""Source divergence against a plain version, on texts made up for the test."""

import collections
import random
import re

import pytest

from silverline.llm import divergence


def expected(rows, top):
    held, counts, groups = collections.defaultdict(int), collections.defaultdict(collections.Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(words)
        for w in set(words):
            held[lang, w] += 1
    out = []
    for lang in {g[0] for g in groups}:
        terms = [w for (x, w), n in held.items() if x == lang and n >= 3]
        sources = sorted(s for x, s in groups if x == lang)
        whole = sum((counts[lang, s] for s in sources), collections.Counter())

        def shares(count):
            total = sum(count[w] for w in terms) + len(terms)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in terms}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        gain = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(sum(gain(p[s][w], p[o][w]) for w in terms), o) for o in sources if o != s]
            marks = [(gain(p[s][w], q[w]), w) for w in terms if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", pairs), ("term", marks)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                        if part == "pair" or i < top]
    return sorted(out)


@pytest.mark.parametrize("sources, terms", [(32, 8192), (2, 7)])
def test_against_plain_version(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    rng = random.Random(sources)
    words = ["The", "the", "über", "ÜBER", "中文", "a1b", "x_y", "né-e", "😀", *(chr(97 + i) * 2 for i in range(20))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de"]), rng.choice("abcdefg")) for _ in range(150)]
    rows += [(None, "en", "a"), ("", None, None), ("the the", None, "z"), ("12 34", "fr", "a"), ("12", "fr", "b"), rows[0], rows[0],
             ("the " * 50_000, "en", "b"), ("aa", "en", "only here")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, term int").repartition(3)
    assert sorted(map(tuple, divergence.audit_sources(docs, top_terms=5).collect())) == expected(rows, 5)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
