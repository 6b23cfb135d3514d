"""Language identification with spans for mixed-language text.

Every word gets a score for each language from its letter trigrams.  The
script of its letters narrows the candidates to languages seen in that script.
A Viterbi pass over the words of a document, with a penalty for each change of
language, labels spans; the language with most letters names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.packed import pieces, slices

UNKNOWN = "und"
# Hashed trigrams that a model tells apart.
GRAMS = 1 << 16
# About how many different labelled texts of each language a model is fitted on.
DOCS_PER_LANGUAGE = 1000
# Log-odds that a change of language must outweigh.
SWITCH_PENALTY = 12.0
# Share of a language's letters that a script must have to make it a candidate.
SCRIPT_SHARE = 0.01
# Text whose words take the Viterbi pass together.
SLICE_BYTES = 1 << 23

# First code points of script ranges; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "other"),
    (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point (up to the last assigned ideographs): is it a letter, its lower case, its script."""
    n = 0x32400
    letter = np.fromiter((chr(c).isalpha() for c in range(n)), dtype=bool, count=n)
    lower = np.arange(n, dtype=np.uint32)
    for c in np.flatnonzero(letter[:0x1F000]):
        if len(low := chr(c).lower()) == 1:
            lower[c] = ord(low)
    starts = np.array([start for start, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], dtype=np.uint8)
    return letter, lower, names[np.searchsorted(starts, np.arange(n), side="right") - 1]


@dataclass
class Words:
    """The words (runs of letters of one script) of a run of texts."""

    doc: np.ndarray  # row of each word
    start: np.ndarray  # first character within its text
    letters: np.ndarray  # length
    script: np.ndarray  # script of its letters
    grams: np.ndarray  # hashed trigram of each letter of all words
    first: np.ndarray  # position in grams of each word's first letter


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    letter, lower, script = _characters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    points = np.minimum(points, len(letter) - 1)
    before = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    texts = before[offsets]  # in characters
    where = np.flatnonzero(letter[points])
    doc = np.searchsorted(texts, where, side="right") - 1
    begins = np.ones(len(where), dtype=bool)
    own = script[points[where]]
    begins[1:] = (np.diff(where) > 1) | (np.diff(doc) > 0) | (own[1:] != own[:-1])
    ends = np.r_[begins[1:], True][: len(where)]
    low = lower[points[where]]
    left = np.where(begins, 0, np.r_[0, low[:-1]][: len(low)]).astype(np.uint32)
    right = np.where(ends, 0, np.r_[low[1:], 0][: len(low)]).astype(np.uint32)
    mixed = (left * np.uint32(0x9E3779B1)) ^ (low * np.uint32(0x85EBCA77)) ^ (right * np.uint32(0xC2B2AE3D))
    grams = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAMS.bit_length() + 1)
    first = np.flatnonzero(begins)
    return Words(
        doc=doc[first], start=where[first] - texts[doc[first]], letters=np.diff(np.r_[first, len(where)]),
        script=own[first], grams=grams, first=first,
    )


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray  # GRAMS x languages
    candidates: np.ndarray  # scripts x languages; False rules a language out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, kind, item, n): letters per hashed trigram (kind 0) and per script (kind 1)."""
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for row, data, offsets in pieces(batch.column(0)):
            words = split_words(data, offsets)
            per_letter = np.repeat(words.doc, words.letters)
            names = np.array(langs[row : row + len(offsets) - 1], dtype=object)
            for lang in dict.fromkeys(names):
                of = names == lang
                grams = np.bincount(words.grams[of[per_letter]], minlength=GRAMS)
                chosen = of[words.doc]
                scripts = np.bincount(words.script[chosen], weights=words.letters[chosen], minlength=len(SCRIPT_NAMES))
                for kind, counts in enumerate((grams, scripts)):
                    item = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(item), pa.string()), "kind": np.full(len(item), kind, np.int32),
                        "item": item.astype(np.int32), "n": counts[item].astype(np.int64),
                    })


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (text, lang) rows; rows without lang or text are left out.

    About ``docs_per_language`` different texts of each language are used,
    chosen by a hash of the text; copies count once.  Only counts per trigram and language reach the driver:
    at most GRAMS of them for each language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    rows = labelled.select("lang", "key").distinct().groupBy("lang").count()
    share = rows.select(F.col("lang").alias("of"), (F.lit(docs_per_language) / F.col("count")).alias("share"))
    chance = F.pmod("key", F.lit(1 << 20)) / (1 << 20)
    sample = labelled.join(F.broadcast(share), F.col("lang") == F.col("of")).where(chance < F.col("share"))
    counts = (
        sample.groupBy("lang", "key").agg(F.first("text").alias("text")).select("text", "lang").mapInArrow(_count, "lang string, kind int, item int, n long")
        .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    grams = np.zeros((GRAMS, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    at = counts["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(dtype=int)
    for kind, table in enumerate((grams, scripts)):
        of = (counts["kind"] == kind).to_numpy()
        table[counts["item"].to_numpy()[of], at[of]] = counts["n"].to_numpy()[of]
    scores = np.log((grams + 0.1) / (grams.sum(axis=0) + 0.1 * GRAMS))
    seen = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    # A script that no language was seen in rules none out.
    return LanguageModel(languages, scores.astype(np.float32), seen | ~seen.any(axis=1, keepdims=True))


def best_path(scores: np.ndarray, doc: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: the best-scoring sequence per document, less ``penalty`` a change.

    ``doc`` is sorted.  All documents advance by one word at a time together.
    """
    n_words, n_langs = scores.shape
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if n_words else np.empty(0, int)
    size = np.diff(np.r_[first, n_words])
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
    came_from = np.empty((n_words, n_langs), dtype=np.int16)
    own = np.arange(n_langs, dtype=np.int16)
    total = np.zeros((len(first), n_langs))
    for step, n in enumerate(active):
        word = first[:n] + step
        now = total[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came_from[word] = np.where(switched > now, top[:, None], own)
        total[:n] = np.maximum(now, switched) + scores[word]
    label = np.empty(n_words, dtype=np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        word = first[:n] + step
        label[word] = state[:n]
        state[:n] = came_from[word, state[:n]]
    return label


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    n_langs = len(model.languages)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    ruled_out = np.where(model.candidates, 0, -1e4).astype(np.float32)
    for batch in slices(batches, -1, SLICE_BYTES):
        n, text = len(batch), batch.num_columns - 1
        parts = []
        for row, data, offsets in pieces(batch.column(text)):
            words = split_words(data, offsets)
            if len(words.doc) and n_langs:
                scores = np.stack([np.add.reduceat(of[words.grams], words.first) for of in model.scores.T], axis=1)
                parts.append((
                    (words.doc + row).astype(np.int32), words.start.astype(np.int32), words.letters.astype(np.int32),
                    scores + ruled_out[words.script],
                ))
        if parts:
            doc, start, letters, scores = (np.concatenate(x) for x in zip(*parts))
        else:
            doc, start, letters, scores = np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty((0, max(1, n_langs)))
        label = best_path(scores, doc, penalty)
        width = max(1, n_langs)
        share = np.bincount(doc * width + label, weights=letters, minlength=n * width).reshape(n, width)
        total = share.sum(axis=1)
        best = np.where(total > 0, share.argmax(axis=1), n_langs)
        opens = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (label[1:] != label[:-1])]) if len(doc) else np.empty(0, int)
        closes = np.r_[opens[1:], len(doc)][: len(opens)] - 1
        spans = pa.StructArray.from_arrays(
            [
                pa.array(start[opens].astype(np.int32)), pa.array((start[closes] + letters[closes]).astype(np.int32)),
                pa.array(names[label[opens]], pa.string()),
            ],
            ["start", "end", "lang"],
        )
        per_doc = np.r_[0, np.cumsum(np.bincount(doc[opens], minlength=n))].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:text], pa.array(names[best], pa.string()),
                pa.array(share.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(per_doc), spans),
            ],
            [*batch.schema.names[:text], "lang_pred", "score", "spans"],
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``keep`` columns (doc_id unless given) with lang_pred, score and spans of each text.

    ``lang_pred`` has most letters in the text, ``score`` is its share of them,
    and ``spans`` lists (start, end, lang) in characters.  A text that is null
    or has no letter is ``und`` with score 0 and no spans, as every text is for
    a model without languages.  Ties go to the language first in order.  Rows
    stay apart, so repeated ids don't matter.
    """
    chosen = docs.select(*(keep or ["doc_id"]), F.col("text").alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    schema = f"{kept}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return chosen.mapInArrow(lambda batches: _identify(batches, model, penalty), schema)
