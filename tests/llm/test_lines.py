"""Line deduplication against a brute-force search for repeated runs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopmart.llm import lines
from shopmart.llm.scripts import count_words


def _expected(rows, min_words):
    """Text of each document without lines in a run that also occurs earlier."""
    sequences = [(i, [x for x in (t or "").split("\n") if x.strip(" \t\r\x0b\x0c")]) for i, t in sorted(rows)]
    starts = [(d, k) for d, (_, s) in enumerate(sequences) for k in range(len(s))]
    gone = {d: set() for d in range(len(sequences))}
    for d, k in starts:
        own = sequences[d][1]
        longest = 0
        for e, j in starts:
            if (e, j) >= (d, k):
                break
            other, n = sequences[e][1], 0
            while k + n < len(own) and j + n < len(other) and own[k + n] == other[j + n]:
                n += 1
            longest = max(longest, n)
        if sum(len(x.split()) for x in own[k : k + longest]) >= min_words:
            gone[d].update(range(k, k + longest))
    return {i: (len(gone[d]), [x for k, x in enumerate(s) if k not in gone[d]]) for d, (i, s) in enumerate(sequences)}


def test_runs_against_brute_force(documents):
    rng = random.Random(11)
    pool = ["a", "b b", "c c c", "d d d d", "e e e e e", "f f f f f f f", "é", "  ", ""]
    rows = []
    for i in range(70):
        part = [rng.choice(pool) if rng.random() < 0.7 else f"only in {i} {rng.random()}" for _ in range(rng.randrange(1, 14))]
        rows.append((i, "\n".join(part)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "b b\n" * 40), (104, rows[0][1])]
    got = lines.remove_repeated_lines(documents(rows)).collect()
    expected = _expected(rows, 5)
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        n, left = expected[r.doc_id]
        assert r.n_removed == n, (r.doc_id, texts[r.doc_id], r.text)
        if n == 0:
            assert r.text == texts[r.doc_id]
        else:
            assert [x for x in r.text.split("\n") if x.strip()] == left
            assert r.n_chars == len(r.text)


def test_odd_rows(documents):
    line = "one two three four five"
    docs = documents([(None, line), (3, line), (3, line), (3, "another text\n" + line)])
    docs = docs.withColumn("N_Removed", F.lit("clashes")).withColumn("size", F.lit(0))
    got = lines.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "n_removed"]
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, line), (3, ""), (3, ""), (3, "another text")]
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_without_spaces_go(documents):
    rows = [(1, "版权所有，未经许可不得转载\n甲"), (2, "版权所有，未经许可不得转载\n甲\n乙"), (3, "乙"), (4, "สงวนลิขสิทธิ์"), (5, "สงวนลิขสิทธิ์\nx")]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(documents(rows)).collect()}
    assert got == {1: rows[0][1], 2: "乙", 3: "乙", 4: rows[3][1], 5: "x"}


def test_words_of_a_line():
    counts = {"a - b": 3, "don't stop": 2, "é\u00a0è": 2, "你好，世界": 4, "“使用Python编程”": 5, "see 東京, now": 4}
    assert {text: count_words(text.encode()) for text in counts} == counts


def _maximal_runs(rows):
    """(doc, place, lines, copies) of every run that recurs, and recurs less often if a line longer."""
    sequences = {i: [x for x in t.split("\n") if x.strip()] for i, t in rows}
    places = {}
    for i, s in sorted(sequences.items()):
        for a in range(len(s)):
            for b in range(a + 1, len(s) + 1):
                places.setdefault(tuple(s[a:b]), []).append((i, a))
    lines = {x for s in sequences.values() for x in s}
    found = set()
    for run, at in places.items():
        longer = [(x, *run) for x in lines] + [(*run, x) for x in lines]
        if len(at) > 1 and all(len(places.get(r, ())) < len(at) for r in longer):
            found.add((*at[0], len(run), len(at)))
    return found


def test_maximal_runs_against_brute_force(documents):
    rng = random.Random(5)
    long = [f"line {i % 23} of {i % 7}" for i in range(45)]
    rows = [(i, "\n".join(rng.choice("aabcd") for _ in range(rng.randrange(1, 12)))) for i in range(25)]
    rows += [(30, "\n".join(long)), (31, "\n".join(["x", *long[3:40], "y"])), (32, "\n".join(long[:21])), (33, "z\n" * 19)]
    got = [tuple(r) for r in lines.repeated_runs(documents(rows + rows[:2]), min_words=1).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _maximal_runs(rows)


def test_no_repeats_and_no_rows(documents):
    docs = documents([(1, "a b c d e"), (2, None), (3, "f")])
    assert lines.repeated_runs(docs).count() == 0
    assert lines.repeated_runs(docs.limit(0)).count() == 0
