"""Benchmark leaks: tiling against a plain implementation, and whole passages in documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopmart.llm import leaks


def _covered(ours, theirs, min_match):
    """Greedy tiling by looking at every pair of places for the longest free match."""
    a_free, b_free, total = [True] * len(ours), [True] * len(theirs), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(ours)):
            for b in range(len(theirs)):
                n = 0
                while a + n < len(ours) and b + n < len(theirs) and ours[a + n] == theirs[b + n] and a_free[a + n] and b_free[b + n]:
                    n += 1
                best = min(best, (-n, a, b))
        n, a, b = -best[0], *best[1:]
        if n < min_match:
            return total
        total += n
        a_free[a : a + n] = b_free[b : b + n] = [False] * n


def test_tiling_against_plain_search():
    rng = random.Random(4)
    for _ in range(150):
        ours, theirs = (rng.choices("abc", k=rng.randrange(3, 25)) for _ in range(2))
        seeds = [(a, b) for a in range(len(ours) - 2) for b in range(len(theirs) - 2) if ours[a : a + 3] == theirs[b : b + 3]]
        tiles = leaks.tile(*np.array(seeds).T, 3) if seeds else []
        assert sum(n for *_, n in tiles) == _covered(ours, theirs, 3)


def test_leaks_are_found_and_clean_documents_left_alone(spark, documents):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnoé", k=6)) for _ in range(n))

    items = [prose(30).split() for _ in range(8)]
    table = [(k, " ".join(x)) for k, x in enumerate(items)] + [(90, None), (91, ""), (92, "too short"), (0, " ".join(items[0]))]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    rows = [
        (1, f"{prose(50)} {' '.join(items[0]).upper()}. {prose(20)}"),
        (2, f"{prose(9)}\n{', '.join(items[1][15:])} {prose(9)} {' '.join(items[1][:15])}"),
        (3, " ".join(items[2][:10])),
        (4, prose(30_000) + " " + " ".join(items[3])),
        (5, prose(300)), (6, None), (7, ""), (8, "too short"),
        (None, " ".join(items[4])), (9, " ".join(items[5])), (9, " ".join(items[5])),
    ]
    docs = documents(rows).withColumn("seed", F.lit("extra"))
    got = {(r.doc_id, r.item_id): r.coverage for r in leaks.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 0): 1.0, (2, 1): 1.0, (4, 3): 1.0, (None, 4): 1.0, (9, 5): 1.0}
    clean = leaks.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 5, 6, 7, 8]
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == 0
    assert leaks.without_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_items_in_scripts_without_spaces_are_found(spark, documents):
    items = [
        "水的沸点是多少？在海平面上，水在一百摄氏度沸腾。",
        "日本で一番高い山は何ですか。富士山です。",
        "เมืองหลวงของประเทศไทยคือเมืองใด",
        "“Quel est le plus long fleuve” — «de France»…",
    ]
    around = ["今天我们来看一道题目：{}这道题目并不难，请大家自己想一想", "次の問題を読んでください。{}答えは後で説明します", "คำถามต่อไปนี้ง่ายมาก{}ขอให้ทุกคนลองตอบ", "{}"]
    copies = [text.format(item) for text, item in zip(around, items)]
    copies[3] = "quel est le plus long fleuve de france"
    rows = [*enumerate(copies), *((10 + k, text.format("") * 20) for k, text in enumerate(around[:3]))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = leaks.find_leaks(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(4)]
    assert all(r.coverage > 0.8 for r in got)


def test_tokens_of_mixed_scripts():
    def tokens(text):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        return leaks.token_hashes(data, np.array([0, len(data)]))[1].tolist()

    assert len(tokens("用Python编程，很好 été")) == 1 + 1 + 2 + 2 + 1
    assert tokens("a，b\u3000c") == tokens("A b c")
    assert tokens("一二三四五")[:1] == tokens("一二三四六")[:1] != tokens("一二三五")[:1]


def test_common_phrases_join_nothing(documents, spark):
    phrase = "in the year of our lord then"
    items = [(i, f"{phrase} " + " ".join(f"item{i}word{k}" for k in range(20))) for i in range(30)]
    rows = [(i, f"{phrase} " + " ".join(f"doc{i}word{k}" for k in range(50))) for i in range(40)] + [(99, "so " + items[7][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(documents(rows), benchmark).collect()] == [(99, 7)]
    # The phrase covers 7 of 27 tokens, and with the next seeds still under half.
    place = np.arange(23)
    item = pa.table({"item_id": [1] * 23, "item_place": place, "tokens": [27] * 23, "seed": place, "n": np.where(place < 3, 41, 1)})
    told = leaks._telling(item, 5, 0.5)["seed"].to_pylist()
    assert told == list(range(9, 23))


def test_telling_seeds_lose_no_leak():
    rng = np.random.default_rng(5)
    for _ in range(300):
        tokens = int(rng.integers(5, 40))
        place = np.arange(tokens - 4)
        item = pa.table({"item_id": place * 0, "item_place": place, "tokens": place * 0 + tokens, "seed": place, "n": rng.integers(0, 4, len(place))})
        told = set(leaks._telling(item, 5, 0.5)["seed"].to_pylist())
        left_out = [p for p in place if p not in told]
        assert len({p + k for p in left_out for k in range(5)}) < 0.5 * tokens
