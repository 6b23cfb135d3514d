"""Language identification: held-out accuracy, spans of mixed texts, scripts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopmart.llm import languages

# Word lists made up for the test.
WORDS = {
    "aa": "the thing with those other things that they were thinking through".split(),
    "bb": "über schön straße nicht zwischen möglichkeit einen würde geschichte".split(),
    "cc": "привет который человек сказал время большой города".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(WORDS[lang], k=30)), lang) for lang in WORDS for _ in range(20)]
    rows += [(None, "aa"), ("no label here", None)]
    return languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy_and_spans(documents, model):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.choice([3, 40]))), None, lang))
    mixed = " ".join(WORDS["aa"] * 4), " ".join(WORDS["bb"] * 2)
    rows += [(100, None), (101, ""), (102, "42 -- !?\n"), (103, ", ".join(mixed)), (104, "the thing " * 30_000)]
    rows += [(105, "漢字"), (None, "the other thing"), (None, "the other thing")]
    got = languages.identify_languages(documents(rows), model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == rest[1] for i, _, *rest in rows if rest)
    for i in (100, 101, 102):
        assert (by_id[i].lang_pred, by_id[i].score, by_id[i].spans) == ("und", 0.0, [])
    first, second = by_id[103].spans
    assert (first.start, first.end, first.lang) == (0, len(mixed[0]), "aa")
    assert (second.start, second.end, second.lang) == (len(mixed[0]) + 2, sum(map(len, mixed)) + 2, "bb")
    assert 0.5 < by_id[103].score < 1 and by_id[103].lang_pred == "aa"
    assert by_id[105].lang_pred in WORDS


def test_best_path_against_every_path():
    rng = np.random.default_rng(3)
    doc = np.repeat([0, 1, 2, 5], [1, 6, 4, 7])
    scores = rng.normal(size=(len(doc), 3)) * 3
    label = languages.best_path(scores, doc, 2.0)
    for d in set(doc):
        own = scores[doc == d]
        paths = np.stack(np.meshgrid(*[range(3)] * len(own), indexing="ij"), -1).reshape(-1, len(own))
        value = own[np.arange(len(own)), paths].sum(1) - 2.0 * (np.diff(paths, axis=1) != 0).sum(1)
        assert (label[doc == d] == paths[value.argmax()]).all()


def test_model_without_labels_knows_no_language(spark, documents):
    empty = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    got = languages.identify_languages(documents([(1, "words"), (2, None)]), empty).collect()
    assert [r.lang_pred for r in got] == ["und", "und"]


def test_copies_of_a_text_count_once(documents):
    texts = {f"l{k}": f"{chr(97 + k) * 3} some words of language {k}" for k in range(8)}
    copies = documents([(i, text, None, lang) for lang, text in texts.items() for i in range(40)])
    model = languages.fit_languages(copies, docs_per_language=1)
    once = languages.fit_languages(documents([(0, text, None, lang) for lang, text in texts.items()]))
    assert model.languages == sorted(texts)
    assert (model.scores == once.scores).all()


def test_words_end_where_the_script_changes(documents):
    chinese, english = "股市场今天上涨", "the market rose today"
    model = languages.fit_languages(documents([(1, chinese, None, "zh"), (2, english, None, "en")]))
    rows = [(1, "A股市场今天上涨"), (2, "today" + chinese), (3, "市场 the market rose")]
    got = {r.doc_id: r for r in languages.identify_languages(documents(rows), model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "zh", 2: "zh", 3: "en"}
    assert [(s.start, s.end, s.lang) for s in got[2].spans] == [(0, 5, "en"), (5, 12, "zh")]
