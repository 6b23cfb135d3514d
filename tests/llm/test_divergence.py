"""Divergence of sources against a count of every term in every source."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopmart.llm import divergence


def _expected(rows, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = []

    def ranked(lang, source, part, values, most=None):
        values.sort(key=lambda v: (-v[1], v[0].encode()))
        found.extend((lang, source, part, item, value, k) for k, (item, value) in enumerate(values[:most], 1))

    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for g, s in groups if g == lang]
        own = {s: counts[lang, s] for s in sources}
        own[None] = sum(own.values(), Counter())
        size = {s: sum(c[t] for t in kept) for s, c in own.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (size[s] + len(kept)) for t in kept} for s, c in own.items()}
        for s in sources:
            ranked(lang, s, "pair", [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s])
            more = [t for t in kept if own[s][t] and p[s][t] > p[None][t]]
            ranked(lang, s, "term", [(t, (p[s][t] - p[None][t]) ** 2 // p[None][t]) for t in more], top)
    return found


@pytest.mark.parametrize("small", [False, True])
def test_equals_count_of_every_term(documents, monkeypatch, small):
    if small:  # many chunks and blocks
        for name, value in {"LARGEST_CHUNK": 40, "SMALLEST_CHUNK": 5, "OCCURRENCES": 200, "SOURCES": 2}.items():
            monkeypatch.setattr(divergence, name, value)
    rng = random.Random(9)
    words = ["the", "The", "été", "ÉTÉ", "漢字", "a1b", "x-y"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(20)]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", "", None, "z"])
        text = " ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(rng.randrange(60)))
        rows.append((text, lang, source))
    rows += [(None, "en", "silent"), ("", "xx", "one"), ("1 2 3", "xx", "two"), ("only here", "en", "a"), ("long " * 50_000, "en", "b")]
    rows += [rows[3]] * 4
    docs = documents([(i, text, source, lang) for i, (text, lang, source) in enumerate(rows)])
    got = divergence.source_divergence(docs.withColumn("term", F.lit("x")).withColumn("p", F.lit(1)), top_terms=20)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(_expected(rows, 20))


def test_empty_table(documents):
    assert divergence.source_divergence(documents([])).count() == 0
