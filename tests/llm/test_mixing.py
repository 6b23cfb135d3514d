"""Source mixes: targets, apportionment and the documents that make up the mix."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopmart.llm import mixing


def _targets(sizes, weights, share, most):
    """Shares by weight, with what lies above a limit shared again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in open_}
        full |= {s: most * sizes[s] for s in over}


def _rows(rng, n):
    sources = ["web", "books", "Code", "", None, "zürich"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 80, 300])), rng.choice(sources[:3] if i % 3 else sources)) for i in range(n)]
    return [*rows, (n, None, "web"), (n + 1, "one word two\x0bthree", "only"), (n + 2, "", "empty")]


def test_mix_reaches_its_targets(documents):
    rows = _rows(random.Random(1), 700)
    got = mixing.mix_sources(documents(rows), docs_per_shard=40).collect()
    assert len(got) == len(rows)
    texts = {i: (t, s) for i, t, s in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        text, source = texts[r.doc_id]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r.taken
    targets = _targets(sizes, (5, 2, 1), 1.5, 2)
    for r in got:
        source = texts[r.doc_id][1]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(20, 0.02 * target), source


def test_mix_does_not_depend_on_row_order(documents):
    rows = _rows(random.Random(2), 300)
    first = mixing.mix_sources(documents(rows)).collect()
    again = mixing.mix_sources(documents(rows[::-1]).repartition(7)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def _highest_quotients(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        best = max((p for p in votes if votes[p]), key=lambda p: (votes[p] / (2 * won[p] + 1), -p))
        won[best] += 1
    return won


def test_apportionment_matches_seat_by_seat_dealing(spark):
    rng = random.Random(3)
    votes = {g: {p: rng.choice([0, 1, 7, 7, 100, 5000, rng.randrange(1, 99999)]) for p in range(rng.randrange(1, 25))} for g in range(12)}
    seats = {g: rng.choice([0, 1, 3, 50, 900]) for g in votes}
    table = spark.createDataFrame([(g, p, v, seats[g]) for g, x in votes.items() for p, v in x.items()], "g int, p int, v long, n long")
    got = {(r.g, r.p): r.won for r in mixing.sainte_lague(table, "g", "p", "v", "n").collect()}
    for g, x in votes.items():
        if any(x.values()):
            for p, won in _highest_quotients(x, seats[g]).items():
                assert got.get((g, p), 0) == won


def test_mixed_documents_hold_the_words_taken(documents):
    rows = _rows(random.Random(4), 200) + [(900, "same  text\nhere", "web")] * 2
    docs = documents(rows).withColumn("COPY", F.lit("clashes"))
    plan = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    mixed = mixing.mixed_documents(docs).collect()
    words = defaultdict(int)
    for r in mixed:
        assert len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) == r.taken > 0
        assert (dict((i, t) for i, t, _ in rows)[r.doc_id]).startswith(r.text)
        words[r.doc_id] += r.taken
    assert all(words[i] == p.taken for i, p in plan.items() if i != 900)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
