"""Exact duplicates, and the cuckoo-filter index against a plain dictionary."""

from __future__ import annotations

import hashlib
import random

from shopmart.llm import exact


def test_index_against_a_dictionary():
    rng = random.Random(7)
    index, live = exact.CuckooIndex(buckets=2), {}
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    # Digests that share fingerprint and buckets, which only the stored keys tell apart.
    keys += [keys[0][:10] + bytes([i]) * 22 for i in range(6)]
    for step in range(20_000):
        key = rng.choice(keys)
        if key in live and rng.random() < 0.45:
            assert index.delete(key)
            del live[key]
        elif key not in live:
            assert index.find(key) is None and not index.delete(key)
            index.insert(key, [step])
            live[key] = [step]
        else:
            assert index.find(key) == live[key]
    assert dict(index.items()) == live


def test_largest_id_of_each_text_stays(documents):
    rows = [(1, "Same Text"), (8, "same text"), (3, "SAME TEXT"), (4, None), (5, ""), (6, "É"), (7, "é"), (9, "x" * 300_000), (8, "same text"), (None, "Same text"), (None, "alone")]
    got = exact.exact_duplicates(documents(rows)).collect()
    text = {"same text": 8, "": 5, "É": 6, "é": 7, "x" * 300_000: 9, "alone": None}
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): (t, keep) for t, keep in text.items()}
    sizes = {"same text": 5, "": 2}
    for r in got:
        t, keep = by_digest[r.text_sha256]
        assert (r.keep_id, r.group_size, r.kept) == (keep, sizes.get(t, 1), r.doc_id == keep)
    assert exact.exact_duplicates(documents([])).count() == 0


def test_stored_index_takes_arrivals_and_withdrawals(documents):
    first = exact.update_index(exact.text_digests(documents([(1, "a"), (2, "b"), (3, "a")])))
    withdrawn = first.where("keep_id = 3").select("text_sha256")
    later = exact.text_digests(documents([(4, "B"), (5, "c"), (0, "a")]))
    got = exact.update_index(later, stored=first, withdrawn=withdrawn)
    assert sorted((r.keep_id, r.group_size) for r in got.collect()) == [(0, 1), (4, 2), (5, 1)]
