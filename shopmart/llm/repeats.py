"""Long byte strings that occur more than once, cut wherever they occur again.

Every string of ``length`` bytes has one anchor: of the short grams inside it,
the one with the smallest hash.  Equal strings have equal anchors, and
neighbouring strings mostly share theirs, so a text falls into runs of starts
with one anchor.  Runs are shuffled and sorted by anchor:

* Of runs with identical bytes the first keeps its place in the text; all
  strings of the others occur earlier.
* Runs with one anchor but different bytes, as at the ends of a repeated
  passage, are split into a few parts that are compared in the same way.  Only
  parts that still differ, though all their strings share most of their bytes,
  are compared string by string.

Only a hash per run crosses the network, about one for 38 bytes of text, and
strings are spelled out for the last case alone.  Sorting is Spark's, which
spills to disk, and tasks read it in batches, so neither a shard nor a passage
that half of the documents share has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmart.llm.packed import pieces, slices
from shopmart.session import reliable_checkpoint

LENGTH = 100
GRAM = 24
_ROOM = 12  # bits for the number of starts in a run, and for the way to its anchor
_PARTS = 4  # parts of a run that are compared before single strings

_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(6).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


class _Hashes:
    """Hash of any stretch of ``data`` in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * np.cumprod(np.full(len(data), _BASE)), out=self._sums[1:])
        self._back = np.cumprod(np.full(len(data) + 1, _INVERSE))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        h = (self._sums[start + size] - self._sums[start]) * self._back[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _run_batch(anchor: np.ndarray, content: np.ndarray, doc: pa.Array, place: np.ndarray) -> pa.RecordBatch:
    """Runs, of which copies of another one in the batch are marked as such.

    A copy needs no partner any more, so it gets an anchor of its own: of a
    passage that very many texts share, few runs per batch meet in one task.
    """
    number = doc.to_numpy(zero_copy_only=False)
    order = np.lexsort((place, number, content, anchor))
    new = np.r_[True, (np.diff(anchor[order]) != 0) | (np.diff(content[order]) != 0)][: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again = np.zeros(len(order), dtype=bool)
    again[order] = (number[order] != number[first]) | (place[order] != place[first])
    own = (number.astype(np.uint64) * _BASE ^ place.astype(np.uint64)) * _BASE
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(again, own.view(np.int64), anchor)), pa.array(content), doc, pa.array(place), pa.array(again)],
        ["anchor", "content", "doc", "place", "again"],
    )


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(anchor, content, doc, place, again) of each run of starts.

    ``place`` packs the first start, the bytes from there to the anchor and
    the number of starts.
    """
    width = length - GRAM + 1
    for batch in batches:
        for row, data, offsets in pieces(batch.column(1)):
            if len(data) < length:
                continue
            hashes = _Hashes(data)
            grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
            ranked = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
            anchor = (_smallest(ranked, width) & _LOW).astype(np.int64)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
            whole = np.flatnonzero(np.arange(length, len(anchor) + length) <= offsets[doc + 1])
            if not len(whole):
                continue
            at, of = anchor[whole], doc[whole]
            first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(of) != 0)])
            start, n = whole[first], np.diff(np.r_[first, len(whole)])
            place = (start - offsets[of[first]]) << 2 * _ROOM | (at[first] - start) << _ROOM | n
            yield _run_batch(
                grams[at[first]].view(np.int64), hashes.of(start, n + length - 1).view(np.int64),
                batch.column(0).take(pa.array(of[first] + row)), place,
            )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc, place, again) of sorted runs that are copies, or whose anchor has other contents too.

    Of the anchor that a batch ends in, the first and the last run are
    remembered for the next batch.
    """
    held = np.empty((0, 5), dtype=np.int64)
    told = np.empty(0, dtype=bool)  # held rows that needn't be given any more
    for batch in batches:
        rows = np.concatenate([held, np.stack([x.to_numpy(zero_copy_only=False) for x in batch.columns], axis=1)])
        known = np.r_[told, np.zeros(len(batch), dtype=bool)]
        old = np.arange(len(rows)) < len(held)
        if not len(rows):
            continue
        new_anchor = np.r_[True, rows[1:, 0] != rows[:-1, 0]]
        new_content = new_anchor | np.r_[True, rows[1:, 1] != rows[:-1, 1]]
        same_row = np.r_[False, (rows[1:] == rows[:-1]).all(axis=1)]
        starts = np.flatnonzero(new_anchor)
        several = np.repeat(np.add.reduceat(new_content.astype(np.int64), starts) > 1, np.diff(np.r_[starts, len(rows)]))
        again = ~old & (rows[:, 4].astype(bool) | (~new_content & ~same_row))
        given = again | (new_content & several & ~known)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(rows[given, k]) for k in (0, 2, 3)), pa.array(again[given])],
            ["anchor", "doc", "place", "again"],
        )
        first, last = starts[-1], len(rows) - 1
        keep = [first] if first == last else [first, last]
        held, told = rows[keep], np.array([several[first], True])[: len(keep)]


def _spelled(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The starts of the runs listed beside each text, split by their way to the anchor.

    With several ``parts``, starts whose ways fall into one part stay a run:
    (anchor, content, doc, place, again), where the new ``anchor`` stands for the
    bytes that all strings of such a part share, wherever the run was cut.
    Otherwise each start is a row of its own, ``content`` is its string and
    ``place`` its start in bytes.
    """
    step = -(-(length - GRAM + 1) // parts)
    for batch in slices(batches, 1, 1 << 20):
        data, offsets = next((d, o) for _, d, o in pieces(batch.column(1), 1 << 40))
        runs = batch.column(2)
        flat = runs.flatten()
        text = np.repeat(np.arange(len(batch)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        anchor, place = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(2))
        start, lead, n = place >> 2 * _ROOM, place >> _ROOM & ((1 << _ROOM) - 1), place & ((1 << _ROOM) - 1)
        # Another text under a repeated id may be too short.
        fits = start + n + length - 1 <= np.diff(offsets)[text]
        text, anchor, start, lead, n = (x[fits] for x in (text, anchor, start, lead, n))
        low = (lead - n + 1) // step
        count = lead // step - low + 1 if parts > 1 else n
        each = np.repeat(np.arange(len(n)), count)
        k = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        hashes, text, anchor = _Hashes(data), text[each], anchor[each]
        if parts > 1:
            part, at = low[each] + k, (start + lead)[each]
            far = np.minimum(lead[each], (part + 1) * step - 1)
            n = far - np.maximum((lead - n + 1)[each], part * step) + 1
            shared = hashes.of(at - part * step + offsets[text], length - step + 1)
            anchor = ((anchor.view(np.uint64) * _BASE + part.astype(np.uint64)) ^ shared).view(np.int64)
            start, place = at - far, (at - far) << 2 * _ROOM | far << _ROOM | n
        else:
            start = place = start[each] + k
            n = 1
        content, doc = hashes.of(start + offsets[text], n + length - 1).view(np.int64), batch.column(0).take(pa.array(text))
        if parts > 1:
            yield _run_batch(anchor, content, doc, place)
        else:
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content), doc, pa.array(place)], ["anchor", "content", "doc", "place"]
            )


def _number(doc_id: str) -> Column:
    """The id with null as the smallest number, so that it joins like others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))


def _texts(docs: DataFrame) -> DataFrame:
    """Both joins with the texts use these columns, so that they share one shuffle."""
    return docs.select(_number("doc_id").alias("doc"), "doc_id", "text")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, spans): per document the (start, end) in bytes, maybe overlapping, that an earlier string covers.

    Earlier means in a smaller doc_id, or before it in the same text.
    """
    if not GRAM < length < 1 << _ROOM:
        raise ValueError(f"length must lie between {GRAM + 1} and {(1 << _ROOM) - 1}")
    texts = _texts(docs)
    string = "anchor long, content long, doc long, place long"
    run = f"{string}, again boolean"

    def compared(runs: DataFrame) -> DataFrame:
        return runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place").mapInArrow(
            _compared, "anchor long, doc long, place long, again boolean"
        )

    def spelled(runs: DataFrame, parts: int) -> DataFrame:
        listed = runs.where("not again").groupBy("doc").agg(F.collect_set(F.struct("anchor", "place")).alias("runs"))
        return texts.join(listed, "doc").select("doc", "text", "runs", "doc_id").mapInArrow(
            lambda b: _spelled(b, length, parts), run if parts > 1 else string
        )

    whole = reliable_checkpoint(compared(texts.select("doc", "text").mapInArrow(lambda b: _runs(b, length), run)))
    parts = compared(spelled(whole, _PARTS))
    place = F.struct("doc", "place")
    before = F.lag(place).over(W.partitionBy("anchor", "content").orderBy("doc", "place"))
    later = spelled(parts, 1).withColumn("before", before).where(F.col("before") != place)
    start = F.shiftright("place", 2 * _ROOM)
    spans = whole.union(parts).where("again").select(
        "doc", start.alias("start"), (start + F.col("place").bitwiseAND((1 << _ROOM) - 1) + length - 1).alias("end")
    ).union(later.select("doc", "place", F.col("place") + length))
    return spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, 1 << 24):
        kept, sizes, removed, n_spans = [], [], [], []
        for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            text = text.as_py() or b""
            gone = np.zeros(len(text) + 2, dtype=np.int64)
            if spans.is_valid and len(text):
                start, end = (np.minimum(spans.values.field(k).to_numpy(zero_copy_only=False), len(text)) for k in range(2))
                np.add.at(gone, start + 1, 1)
                np.add.at(gone, end + 1, -1)
            covered = np.cumsum(gone)[: len(text) + 1] > 0  # with a free place in front
            kept.append(np.frombuffer(text, dtype=np.uint8)[~covered[1:]].tobytes() if covered.any() else text)
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            n_spans.append(int((covered[1:] & ~covered[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, n_spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without each byte that a string of
    ``length`` bytes covers which also starts earlier; ``n_spans`` counts the
    stretches removed.  A cut may part a character, hence bytes.  A null text
    is empty, and matches don't cross documents.  Rows equal in doc_id and
    text are one document; spans of rows that share a doc_id only are cut from
    each of them.
    """
    spans = repeated_spans(docs, length)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).join(spans, "doc", "left").select(
        "doc_id", "text", "spans"
    ).mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
