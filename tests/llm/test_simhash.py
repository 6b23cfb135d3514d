"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shopmart.llm import simhash


def _fingerprint(text, n=3):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, max_bits):
    """Smallest key reachable from each key over pairs within max_bits."""
    best = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, x in values.items():
            for b, y in values.items():
                if (x ^ y).bit_count() <= max_bits and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_documents_against_brute_force(documents):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "ÉTÉ", "été", "x", "42", "zeta", "omega"]
    rows = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 400]))]
        rows.append((3 * i, " ".join(base)))
        if i % 4 == 0:  # an edited copy
            base[rng.randrange(len(base))] = "edited"
            rows.append((3 * i + 1, "\n".join(base)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "ALPHA"), (904, "alpha"), (905, "a b")]
    rows.append((906, "long text " * 70_000))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {i: _fingerprint(t) for i, t in rows}
    best = _components(prints, 2)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", best[i]) for i, _ in rows
    }


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_variants_lose_no_link(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(4):  # crowds around a centre, and chains away from it
        centre = rng.getrandbits(64)
        for _ in range(150):
            x = centre
            for _ in range(rng.randrange(5)):
                x ^= 1 << rng.randrange(64)
            values.add(x)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = simhash.fingerprint_links(fps, max_bits).collect()
    assert len(links) < 40 * len(values)
    parent = {v: v for v in signed}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert (signed[a] ^ signed[b]).bit_count() <= max_bits
        parent[max(find(a), find(b))] = min(find(a), find(b))
    best = _components(dict(zip(signed, signed.values())), max_bits)
    groups, expected = {}, {}
    for v in signed:
        groups.setdefault(find(v), set()).add(v)
        expected.setdefault(best[v], set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowds_are_linked_across_the_top_bit(spark, max_bits):
    rng = random.Random(63)
    high, low, top = rng.getrandbits(31), rng.getrandbits(32), 1 << 63
    # The pair shares each half with a crowd, so no variant compares it directly.
    values = {high << 32 | low, high << 32 | low | top}
    values |= {high << 32 | rng.getrandbits(32) for _ in range(100)}
    values |= {rng.getrandbits(31) << 32 | low for _ in range(100)}
    fps = spark.createDataFrame([(v - (1 << 64) if v & top else v,) for v in values], "fp long")
    links = {frozenset((a, b)) for a, b in simhash.fingerprint_links(fps, max_bits).collect() if a != b}
    assert links == {frozenset((high << 32 | low, (high << 32 | low) - top))}


def test_one_document_of_each_group_stays(documents):
    rows = [(5, "one two three four"), (2, "one two three four"), (9, "something else entirely here"), (9, "something else entirely here"), (None, "x"), (4, "x")]
    docs = documents(rows).withColumn("fp", F.lit(1)).withColumn("node", F.lit("extra"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 9, 9]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
