"""Repeated byte strings against a dictionary of all strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shopmart.llm import repeats


def _expected(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if (string := data[k : k + length]) in seen:
                gone[k : k + length] = [True] * length
            seen.add(string)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def test_documents_against_dictionary(documents):
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcé ", k=rng.choice([60, 99, 100, 101, 150, 900]))) for _ in range(12)]
    rows = []
    for i in range(90):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices("xyzü ", k=rng.randrange(80))) for _ in range(rng.randrange(6))]
        rows.append((i, "".join(p[rng.randrange(20) :] for p in parts)))
    rows += [(200, None), (201, ""), (202, "a" * 5000), (203, "ab" * 700), (204, rows[5][1]), (None, passages[5]), (205, "q" * 100), (206, "q" * 99)]
    expected = _expected(rows, 100)
    got = repeats.without_repeats(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], r.doc_id
    assert repeats.without_repeats(documents([])).count() == 0


def test_comparison_does_not_depend_on_batches():
    rng = random.Random(10)
    rows = sorted((rng.randrange(6), rng.randrange(4), rng.randrange(9), rng.randrange(3), False) for _ in range(300))
    rows += [(7, 1, 3, 1, True), (8, 1, 3, 2, False)]
    names = ["anchor", "content", "doc", "place", "again"]
    whole = pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    def collect(batches):
        return sorted(tuple(r.values()) for b in repeats._compared(batches) for r in b.to_pylist())

    expected = collect(iter([whole]))
    for size in (1, 2, 7, 50):
        assert collect(whole.slice(k, size) for k in range(0, len(rows), size)) == expected


def test_copies_in_a_batch_do_not_meet_again():
    anchor, content = np.array([5, 5, 5, 5, 6]), np.array([1, 1, 1, 2, 1])
    doc, place = pa.array([9, 4, 4, 8, 2]), np.array([0, 7, 7, 0, 3])
    batch = repeats._run_batch(anchor, content, doc, place).to_pydict()
    assert batch["again"] == [True, False, False, False, False]
    assert batch["anchor"][0] != 5 and batch["anchor"][1:] == [5, 5, 5, 6]
