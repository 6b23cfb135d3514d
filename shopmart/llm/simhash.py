"""Near-duplicate documents by SimHash and deletion-variant signatures.

Two fingerprints that differ in at most ``max_bits`` bits, cut into enough
segments, agree in some segment but for one bit at most.  So each distinct
fingerprint is indexed under every variant of every segment with one bit
wiped out; fingerprints within reach share a variant, an equality shuffle
brings them together, and their full distance is checked there.

Large groups of slightly edited copies crowd a variant.  A crowded variant is
not compared pair by pair: its members go to a second equality step, on the
values one bit away from each.  Two fingerprints share such a value exactly
when they differ in two bits or fewer, and at most 65 of them share one, so no
group there can grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.components import connected_components
from shopmart.session import reliable_checkpoint

HASH_SEED = 42
# Members of one variant that are compared directly.
CROWD = 64
# Shingle hashes turned into bit counts at a time.
_HASHES_AT_ONCE = 1 << 20

# For each byte value, a number whose k-th byte is the value's k-th bit.
_SPREAD = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64).ravel()
)


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words (ASCII lower case, joined by spaces).

    A shorter text gives the hash of its whole sequence, one without words
    none.
    """
    tokens = text.lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    ends = list(accumulate(map((1).__add__, map(len, tokens))))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[words - 1 :])]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each of the 64 bits set."""
    raw = hashes.view(np.uint8).reshape(-1, 8)
    total = np.zeros(64, dtype=np.int64)
    starts = np.arange(0, len(hashes), 255)  # a byte-wide counter holds 255
    for byte in range(8):
        lanes = np.add.reduceat(_SPREAD[raw[:, byte]], starts)
        total[byte * 8 : byte * 8 + 8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return total


def simhash(text: bytes | None, words: int) -> int:
    """64-bit fingerprint: a bit is 1 if over half of the shingle hashes have it."""
    hashes = shingle_hashes(text or b"", words)
    if not hashes:
        return 0
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        counts += _bit_counts(np.array(hashes[at : at + _HASHES_AT_ONCE], dtype=np.uint64))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): the SimHash of each whole text, as a signed 64-bit number."""
    id_type = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fps = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type.simpleString()}, fp long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of segments one of which differs by one bit at most."""
    n = max(2, max_bits // 2 + 1)
    cuts = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(fps: DataFrame, max_bits: int) -> DataFrame:
    """(variant, fp): the wiped bit's number above the segment without that bit."""
    first = [a for a, n in _segments(max_bits) for _ in range(n)]
    width = [n for _, n in _segments(max_bits) for _ in range(n)]
    at = F.col("bit") + 1
    lows = F.array(*map(F.lit, first))
    masks = F.array(*[F.lit(((1 << n) - 1) & ~(1 << (bit - a))) for bit, (a, n) in enumerate(zip(first, width))])
    return fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        F.shiftleft(F.col("bit").cast("long"), 32)
        .bitwiseOR(
            F.call_function("shiftrightunsigned", F.col("fp"), F.element_at(lows, at)).bitwiseAND(
                F.element_at(masks, at)
            )
        )
        .alias("variant"),
        "fp",
    )


def _linked_in_variants(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by variant; members of crowded variants are passed on with a null partner."""
    first = np.array([a for a, n in _segments(max_bits) for _ in range(n)], dtype=np.uint64)
    width = np.array([n for _, n in _segments(max_bits) for _ in range(n)], dtype=np.uint64)
    one = np.uint64(1)
    held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
    crowded = None  # the variant that the last batch ended in, if it is crowded

    def rows(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), other], ["a", "b"])

    def judged(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        full = np.repeat((sizes > CROWD) | (keys[starts] == (-1 if crowded is None else crowded)), sizes)
        if full.any():
            yield rows(np.unique(fps[full]), None)
            keys, fps = keys[~full], fps[~full]
        for step in range(1, int(sizes[sizes <= CROWD].max(initial=1))):
            near = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(near):
                break
            x, y, bit = fps[near], fps[near + step], keys[near] >> 32
            differ = x ^ y
            # Of the variants that a pair shares in a segment, one reports it.
            part = (differ >> first[bit]) & ((one << width[bit]) - one)
            wiped = bit.astype(np.uint64) - first[bit]
            told = (part == one << wiped) | ((part == 0) & (wiped == 0))
            good = told & (np.bitwise_count(differ) <= max_bits)
            if good.any():
                yield rows(x[good], y[good])

    for batch in batches:
        keys = np.concatenate([held_keys, batch.column(0).to_numpy(zero_copy_only=False)])
        fps = np.concatenate([held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield from judged(keys[:last], fps[:last])
        held_keys, held = keys[last:], fps[last:]
        if len(held) > CROWD or held_keys[0] == crowded:
            crowded = held_keys[0]
            yield rows(held, None)
            held_keys, held = held_keys[:0], held[:0]
    if len(held):
        yield from judged(held_keys, held)


def _linked_by_midpoint(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``fps`` through the values at most one bit away from each."""
    bits = F.sequence(F.lit(0), F.lit(63))
    one = F.lit(1).cast("long")
    flipped = F.transform(bits, lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", one, i)))
    around = F.concat(F.array("fp"), flipped)
    near = (
        fps.select("fp", F.explode(around).alias("mid"))
        .groupBy("mid")
        .agg(F.collect_set("fp").alias("near"))
        .where(F.size("near") > 1)
    )
    if max_bits == 1:
        near, hub = near.where(F.array_contains("near", F.col("mid"))), F.col("mid")
    else:
        hub = F.array_min("near")
    return near.select(hub.alias("a"), F.explode("near").alias("b"))


def fingerprint_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) edges that connect distinct fingerprints ``fps`` (column fp) as all links of ``max_bits`` do."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    found = reliable_checkpoint(
        _variants(fps, max_bits)
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(lambda batches: _linked_in_variants(batches, max_bits), "a long, b long")
    )
    rest = found.where("b is null").select(F.col("a").alias("fp")).distinct()
    return found.where("b is not null").union(_linked_by_midpoint(rest, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest doc_id reachable over links.  A
    null text counts as empty; all texts without words have fingerprint zero
    and are linked like any others.  Rows that repeat a doc_id each get a
    result; a null doc_id gets one too but never names a component unless the
    component has no other.  An empty table gives an empty result, and further
    columns are ignored.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = reliable_checkpoint(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    linked = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    linked = reliable_checkpoint(linked)
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = reliable_checkpoint(linked.join(named, "root").select("fp", "component_id"))
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: the document that names its component stays.

    Of rows that repeat a doc_id, all stay or none.
    """
    stays = near_duplicates(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = stays.select(F.col("doc_id").alias("__kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("__kept_id")), "left_semi")
