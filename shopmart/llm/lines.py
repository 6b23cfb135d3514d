"""Repeated runs of lines, cut from later copies by a suffix array over line sequences.

A document is the sequence of its non-blank lines.  A run that another place
holds as well is found by ``runs``; the first place keeps its lines and later
ones lose them.

A run must hold ``min_words`` words to count, so an ordinary short line that
happens to recur stays, while short lines that recur together go.  In scripts
written without spaces each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmart.llm import runs
from shopmart.llm.scripts import count_words

MIN_WORDS = 5


def _number(doc_id: str) -> Column:
    """The id with null as the smallest number, so that it joins like others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))


def _line_hashes(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """One row per text with lines: their hashes, and how many lines from each one on hold enough words."""
    for batch in batches:
        row, hashes, enough = [], [], []
        for k, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
            lines = [x for x in (text or b"").split(b"\n") if x and not x.isspace()]
            if not lines:
                continue
            words = np.r_[0, np.cumsum([count_words(x) or 1 for x in lines])]
            reach = np.searchsorted(words, words[:-1] + min_words)
            row.append(k)
            hashes.append(b"".join(map(xxhash.xxh3_128_digest, lines)))
            enough.append(np.where(reach <= len(lines), reach - np.arange(len(lines)), 0).astype(np.int32).tobytes())
        at = pa.array(row, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(hashes, pa.binary()), pa.array(enough, pa.binary())],
            ["doc_id", "text_key", "hashes", "enough"],
        )


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line of sorted texts; ``pos`` counts on through a partition, with a gap after each text."""
    free, last = TaskContext.get().partitionId() << 40, None
    for batch in batches:
        row, pos, place, hashes, enough = [], [], [], [], []
        keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for k, key in enumerate(keys):
            if key == last:  # a repeated row is one document
                continue
            last = key
            hashes.append(batch.column(2)[k].as_py())
            enough.append(batch.column(3)[k].as_py())
            n = len(enough[-1]) // 4
            row.append(np.full(n, k))
            place.append(np.arange(n, dtype=np.int32))
            pos.append(np.arange(free, free + n))
            free += n + 1
        if row:
            at = pa.array(np.concatenate(row))
            hashed = pa.Array.from_buffers(pa.binary(16), len(at), [None, pa.py_buffer(b"".join(hashes))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(pos)), hashed.cast(pa.binary()), batch.column(0).take(at), batch.column(1).take(at),
                    pa.array(np.concatenate(place)), pa.array(np.frombuffer(b"".join(enough), np.int32)),
                ],
                ["pos", "line", "doc_id", "text_key", "place", "enough"],
            )


def line_sequence(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(pos, line, doc_id, text_key, place, enough): the non-blank lines of all documents in one sequence.

    Documents follow each other by (doc_id, text_key), a null doc_id first,
    and ``pos`` leaves a gap between them.  ``text_key`` is a hash of the text,
    so that rows which share a doc_id are judged apart; rows equal in both are
    one document.  ``place`` counts a text's lines from 0; a run that starts
    there has ``min_words`` words from ``enough`` lines on (0: never).
    """
    texts = runs.stored(
        docs.select(_number("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
            lambda batches: _line_hashes(batches, min_words), "doc_id long, text_key long, hashes binary, enough binary"
        )
    )
    return runs.stored(
        texts.repartitionByRange("doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key")
        .mapInArrow(_numbered_lines, "pos long, line binary, doc_id long, text_key long, place int, enough int")
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, place, lines, copies): each maximal repeated run of lines, at its first place.

    Maximal means that longer by a line at either end, it would occur less
    often.  Copies may overlap.  A null doc_id is given as the smallest number.
    """
    lines = line_sequence(docs, min_words)
    found = runs.maximal(runs.prefix_intervals(runs.prefix_tree(runs.suffix_ranks(lines.select("pos", "line")))))
    return (
        found.join(lines, found.start == lines.pos)
        .where("enough > 0 and lines >= enough")
        .select("doc_id", "place", "lines", "copies")
    )


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, runs): runs of lines (place, lines) of each document that also start earlier.

    Of equal runs the one with the smallest (doc_id, text_key, place) is the
    first.
    """
    lines = line_sequence(docs, min_words)
    tree = runs.prefix_tree(runs.suffix_ranks(lines.select("pos", "line")))
    return (
        runs.longest_earlier(tree, runs.prefix_intervals(tree))
        .join(lines.where("enough > 0").drop("line"), "pos")
        .where("lines >= enough")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("place", "lines")).alias("runs"))
    )


def _cut(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """Take the runs of lines named in the last column out of the text column."""
    for batch in batches:
        copies = batch.column(batch.num_columns - 1)
        texts, removed = batch.column(text_at), np.zeros(len(batch), dtype=np.int32)
        changed = np.flatnonzero(copies.is_valid().to_numpy(zero_copy_only=False))
        if len(changed):
            at = pa.array(changed)
            shorter = []
            for row, text in zip(changed, texts.take(at).cast(pa.binary()).to_pylist()):
                starts, sizes = (x.to_numpy() for x in copies[int(row)].values.flatten())
                step = np.zeros(int((starts + sizes).max()) + 1, dtype=np.int64)
                np.add.at(step, starts, 1)
                np.add.at(step, starts + sizes, -1)
                gone, left, k = set(np.flatnonzero(np.cumsum(step)).tolist()), [], -1
                for line in text.split(b"\n"):
                    solid = bool(line) and not line.isspace()
                    k += solid
                    if not solid or k not in gone:
                        left.append(line)
                removed[row] = len(gone)
                shorter.append(b"\n".join(left) if any(not x.isspace() for x in left if x) else b"")
            mask = np.zeros(len(batch), dtype=bool)
            mask[changed] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(shorter, pa.binary()).cast(texts.type))
        columns = [texts if k == text_at else x for k, x in enumerate(batch.columns[:-1])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*batch.schema.names[:-1], "n_removed"])


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the texts.

    Adds ``n_removed``, the number of lines cut, replacing a column of this
    name; ``n_chars``, if there is one, is brought up to date.  Every row
    stays, with an empty text if only blank lines are left; a null text stays
    null.  Texts without a copy are unchanged to the character.  Blank lines
    are never copies.
    """
    columns = [c for c in docs.columns if c.lower() != "n_removed"]
    copies = later_copies(docs, min_words).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("runs").alias("__runs")
    )
    joined = docs.select(*columns).join(
        copies, (_number("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left"
    ).select(*columns, "__runs")
    text_at = columns.index("text")
    schema = T.StructType([*joined.schema.fields[:-1], T.StructField("n_removed", T.IntegerType())])
    cut = joined.mapInArrow(lambda batches: _cut(batches, text_at), schema)
    if "n_chars" not in columns:
        return cut
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
