"""Benchmark passages in documents, found by greedy string tiling.

Runs of ``min_match`` tokens get a running Karp-Rabin hash in documents and
benchmark items alike, and equal hashes are joined as seeds.  Seeds in step
with each other form matches; for each document and item the longest match is
marked again and again, without overlap on either side, until none of
``min_match`` tokens is left.  The share of an item's tokens that is marked
decides, so an item whose sentences come in another order is caught as well.

In scripts written without spaces every character begins a token, which takes
in the next few characters up to a punctuation mark or space: single characters
recur too often to tell a copy.

A phrase that very many documents and items have would join them all.  So each
item first leaves out its commonest seeds, as many as can't cover enough of the
item by themselves: a document that holds the item shares one of the others.
Only such pairs are joined on all seeds.

Documents are never shuffled whole: a bitmap of fixed size, which holds the
benchmark's hashes, lets through the few seeds that the join can match.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.packed import pieces
from shopmart.llm.scripts import PARTS, STANDS_ALONE, character_kinds
from shopmart.session import reliable_checkpoint

MIN_MATCH = 5
COVERAGE = 0.5
# The bitmap of benchmark hashes has 2 to this power bits (2 MB).
BITMAP_POWER = 24
# Characters in a token of a script without spaces.
SPACELESS_LENGTH = 4

_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
# A number for each byte; ASCII letters count as lower case.
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    table = character_kinds()
    kinds = table[:128][data & 0x7F]
    wide = np.flatnonzero(data >= 0x80)
    if not len(wide):
        return kinds
    signs = data[wide]
    leads = np.flatnonzero(signs >= 0xC0)
    lead = signs[leads].astype(np.int32)
    second, third, fourth = (np.r_[signs, 0, 0, 0][leads + k].astype(np.int32) & 0x3F for k in (1, 2, 3))
    two, three = (lead & 0x1F) << 6 | second, (lead & 0xF) << 12 | second << 6 | third
    four = (lead & 7) << 18 | second << 12 | third << 6 | fourth
    point = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))
    of_lead = np.r_[table[-1], table[np.minimum(point, len(table) - 1)]]
    kinds[wide] = of_lead[np.cumsum(signs >= 0xC0)]
    return kinds


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each token of the texts.

    Tokens are what punctuation and spaces leave between them; in scripts
    without spaces, SPACELESS_LENGTH characters from each one on.
    """
    kinds = _kinds(data)
    where = np.flatnonzero(kinds != PARTS)
    if not len(where):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    signs = data[where]
    alone = kinds[where] == STANDS_ALONE
    row = np.searchsorted(offsets, where, side="right") - 1
    begins = np.r_[True, (np.diff(where) > 1) | (np.diff(row) > 0) | (alone[1:] != alone[:-1])]
    first = np.flatnonzero(begins)
    end = np.r_[first[1:], len(where)]
    if alone.any():
        run = np.cumsum(begins)
        first = np.flatnonzero(begins | (alone & (signs >= 0xC0)))
        end = np.r_[first[1:], len(where)]
        last_of_run = np.searchsorted(run[first], run[first], side="right") - 1
        last = np.minimum(np.arange(SPACELESS_LENGTH - 1, len(first) + SPACELESS_LENGTH - 1), last_of_run)
        end = np.where(alone[first], end[last], end)
    # Capitals from À to Þ are the second byte's 0x80-0x9E after 0xC3.
    accented = np.r_[False, (signs[:-1] == 0xC3) & (signs[1:] >= 0x80) & (signs[1:] <= 0x9E)]
    signs = np.where(accented, signs | 0x20, signs)
    sums = np.r_[np.uint64(0), np.cumsum(_VALUES[signs] * np.cumprod(np.full(len(signs), _BASE)))]
    hashes = (sums[end] - sums[first]) * np.cumprod(np.full(len(signs), _INVERSE))[first]
    return row[first], hashes ^ (hashes >> np.uint64(29))


def _seeds(batches: Iterator[pa.RecordBatch], min_match: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(id, place, tokens, seed) for each run of ``min_match`` tokens that ``bitmap`` has."""
    for batch in batches:
        for start, data, offsets in pieces(batch.column(1)):
            row, hashes = token_hashes(data, offsets)
            n = len(row) - min_match + 1
            if n <= 0:
                continue
            seed = np.zeros(n, dtype=np.uint64)
            for k in range(min_match):
                seed = seed * _STEP + hashes[k : k + n]
            seed ^= seed >> np.uint64(31)
            good = row[:n] == row[min_match - 1 :]
            if bitmap is not None:
                slot = seed >> np.uint64(64 - BITMAP_POWER)
                good &= (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            at = np.flatnonzero(good)
            tokens = np.bincount(row, minlength=len(offsets) - 1)
            begins = np.r_[0, np.cumsum(tokens)][row[at]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row[at] + start)), pa.array((at - begins).astype(np.int32)),
                    pa.array(tokens[row[at]].astype(np.int32)), pa.array(seed[at].view(np.int64)),
                ],
                ["id", "place", "tokens", "seed"],
            )


def _seeds_of(table: DataFrame, key: str, min_match: int, bitmap: np.ndarray | None = None) -> DataFrame:
    schema = f"id {table.schema[key].dataType.simpleString()}, place int, tokens int, seed long"
    return table.select(key, "text").mapInArrow(lambda batches: _seeds(batches, min_match, bitmap), schema)


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Bits set for ``seeds``; at most 2**BITMAP_POWER / 64 numbers reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - BITMAP_POWER)
    words = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits")
    )
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), dtype=np.int64)
    for word, bits in words.collect():
        bitmap[word] = bits
    return bitmap.view(np.uint64)


def tile(ours: np.ndarray, theirs: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (our place, their place, length) from places of equal seeds, longest first.

    A match of n tokens shows as n - min_match + 1 seeds in step.  Ties go to
    the earlier place.
    """
    order = np.lexsort((ours, ours - theirs))
    ours, theirs = ours[order], theirs[order]
    cut = np.flatnonzero(np.r_[True, (np.diff(ours) != 1) | (np.diff(theirs) != 1)])
    length = np.diff(np.r_[cut, len(ours)]) + min_match - 1
    matches = [(-n, a, b) for n, a, b in zip(length.tolist(), ours[cut].tolist(), theirs[cut].tolist())]
    heapq.heapify(matches)
    our_marks, their_marks, tiles = set(), set(), []
    while matches:
        n, a, b = heapq.heappop(matches)
        free, runs = 0, []
        for k in range(-n + 1):
            if k < -n and a + k not in our_marks and b + k not in their_marks:
                free += 1
                continue
            if free >= min_match:
                runs.append((-free, a + k - free, b + k - free))
            free = 0
        if runs == [(n, a, b)]:
            tiles.append((a, b, -n))
            our_marks.update(range(a, a - n))
            their_marks.update(range(b, b - n))
        else:  # what longer tiles left of it waits for its turn
            for run in runs:
                heapq.heappush(matches, run)
    return tiles


def _tiled(batches: Iterator[pa.RecordBatch], min_match: int) -> Iterator[pa.RecordBatch]:
    """Tile each run of rows (doc_id, item_id, place, item_place, tokens) with equal ids."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        pair = _breaks(held)
        if len(pair) > 1:
            yield from _tile_pairs(held.slice(0, pair[-1]), min_match)
            held = held.slice(pair[-1])
    if held is not None and len(held):
        yield from _tile_pairs(held, min_match)


def _breaks(rows: pa.Table) -> np.ndarray:
    """Where a new (doc_id, item_id) begins."""
    if not len(rows):
        return np.empty(0, int)
    change = np.zeros(len(rows), dtype=bool)
    change[0] = True
    for name in ("doc_id", "item_id"):
        codes = rows[name].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        change[1:] |= np.diff(codes) != 0
    return np.flatnonzero(change)


def _tile_pairs(rows: pa.Table, min_match: int) -> Iterator[pa.RecordBatch]:
    starts = _breaks(rows)
    ours, theirs, tokens = (rows[c].to_numpy() for c in ("place", "item_place", "tokens"))
    found = [tile(ours[a:b], theirs[a:b], min_match) for a, b in zip(starts, np.r_[starts[1:], len(rows)])]
    matched = np.array([sum(n for *_, n in tiles) for tiles in found], dtype=np.int32)
    at = pa.array(starts)
    yield pa.RecordBatch.from_arrays(
        [
            rows["doc_id"].take(at).combine_chunks(), rows["item_id"].take(at).combine_chunks(),
            pa.array(np.array([len(tiles) for tiles in found], dtype=np.int32)), pa.array(matched),
            pa.array(matched / tokens[starts]),
        ],
        ["doc_id", "item_id", "n_tiles", "n_tokens", "coverage"],
    )


def _telling(items: pa.Table, min_match: int, coverage: float) -> pa.Table:
    """The seeds of one item without the commonest, which together cover too little of it."""
    place = items["item_place"].to_numpy()
    order = np.argsort(-items["n"].to_numpy(), kind="stable")
    rank = np.empty(len(place), dtype=np.int64)
    rank[order] = np.arange(len(place))
    first = np.full(place.max() + min_match, len(place))  # for each token, the commonest seed that covers it
    for k in range(min_match):
        np.minimum.at(first, place + k, rank)
    covered = np.cumsum(np.bincount(first, minlength=len(place)))[rank]
    return items.filter(pa.array(covered / items["tokens"].to_numpy().min() >= coverage)).select(["item_id", "seed"])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, coverage: float = COVERAGE
) -> DataFrame:
    """(doc_id, item_id, n_tiles, n_tokens, coverage) for each document that holds a benchmark item.

    A document holds an item if tiles of ``min_match`` tokens or more cover at
    least the share ``coverage`` of the item's tokens; case and punctuation
    don't matter.  Items shorter than ``min_match`` tokens are too short to
    tell and, like null texts, never found.  Rows that share a doc_id, or an
    item_id, are taken together.
    """
    theirs = reliable_checkpoint(_seeds_of(benchmark, "item_id", min_match))
    ours = _seeds_of(docs, "doc_id", min_match, _bitmap(theirs)).select(F.col("id").alias("doc_id"), "place", "seed")
    items = theirs.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "tokens", "seed").distinct()
    ours, items = reliable_checkpoint(ours.distinct()), reliable_checkpoint(items)
    common = items.join(ours.groupBy("seed").agg(F.count(F.lit(1)).alias("n")), "seed", "left").fillna(0, ["n"])
    telling = reliable_checkpoint(
        common.groupBy("item_id").applyInArrow(
            lambda rows: _telling(rows, min_match, coverage), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, seed long"
        ).distinct()
    )
    pairs = ours.join(telling, "seed").select(F.col("doc_id").alias("with_doc"), F.col("item_id").alias("with_item")).distinct()
    wanted = items.join(pairs, F.col("item_id").eqNullSafe(F.col("with_item"))).withColumnRenamed("seed", "item_seed")
    return (
        ours.join(wanted, F.col("doc_id").eqNullSafe(F.col("with_doc")) & (F.col("seed") == F.col("item_seed")))
        .select("doc_id", "item_id", "place", "item_place", "tokens")
        .repartition("doc_id", "item_id")
        .sortWithinPartitions("doc_id", "item_id")
        .mapInArrow(
            lambda batches: _tiled(batches, min_match),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
            f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_tiles int, n_tokens int, coverage double",
        )
        .where(F.col("coverage") >= coverage)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("__leaked")), "left_anti")
