"""Exact duplicates through a sharded cuckoo-filter index of live digests.

Digests are dealt over shards.  A shard keeps a cuckoo filter, a compact table
of 16-bit fingerprints in buckets of four, and beside it the stored keys of
each pair of buckets.  A digest whose fingerprint is absent is new without
further reading; a hit is verified against the full digests stored for its
buckets.  Withdrawn texts are deleted from both, and a filter that overflows
is rebuilt at twice the size from the stored keys.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text import ascii_lower
from shopmart.session import reliable_checkpoint

ROWS_PER_SHARD = 1_000_000
# A text's rows are combined into this many parts at most before they meet.
PARTS = 32


class CuckooIndex:
    """Live digests with a record each, found through a cuckoo filter."""

    SLOTS = 4
    MOVES = 200

    def __init__(self, buckets: int = 256) -> None:
        """``buckets`` must be a power of two."""
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._table = array("H", bytes(2 * self.SLOTS * buckets))
        self._stored: dict[int, list[tuple[bytes, list]]] = {}

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        one = int.from_bytes(digest[2:10], "little") & self._mask
        return mark, one, self._other(one, mark)

    def _slot(self, bucket: int, mark: int) -> int:
        """Position of ``mark`` in the bucket, or -1."""
        at = bucket * self.SLOTS
        for k in range(at, at + self.SLOTS):
            if self._table[k] == mark:
                return k
        return -1

    def find(self, digest: bytes) -> list | None:
        """The digest's record, or None if it isn't live."""
        mark, one, two = self._places(digest)
        if self._slot(one, mark) < 0 and self._slot(two, mark) < 0:
            return None
        for key, record in self._stored.get(min(one, two), ()):
            if key == digest:
                return record
        return None

    def insert(self, digest: bytes, record: list) -> None:
        """Add a digest that isn't live."""
        mark, one, two = self._places(digest)
        self._stored.setdefault(min(one, two), []).append((digest, record))
        if not self._place(mark, one, two):
            self._grow()

    def _place(self, mark: int, one: int, two: int) -> bool:
        for bucket in (one, two):
            if (k := self._slot(bucket, 0)) >= 0:
                self._table[k] = mark
                return True
        bucket = one
        for move in range(self.MOVES):
            k = bucket * self.SLOTS + move % self.SLOTS
            mark, self._table[k] = self._table[k], mark
            bucket = self._other(bucket, mark)
            if (k := self._slot(bucket, 0)) >= 0:
                self._table[k] = mark
                return True
        return False

    def _grow(self) -> None:
        """Rebuild from the stored keys at twice the size, or more if that overflows too."""
        live = list(self.items())
        buckets = self._mask + 1
        placed = False
        while not placed:
            buckets *= 2
            self._clear(buckets)
            placed = True
            for digest, record in live:
                mark, one, two = self._places(digest)
                self._stored.setdefault(min(one, two), []).append((digest, record))
                if not self._place(mark, one, two):
                    placed = False
                    break

    def delete(self, digest: bytes) -> bool:
        """Withdraw a digest; False if it isn't live."""
        if self.find(digest) is None:
            return False
        mark, one, two = self._places(digest)
        k = self._slot(one, mark)
        self._table[k if k >= 0 else self._slot(two, mark)] = 0
        home = min(one, two)
        self._stored[home] = [x for x in self._stored[home] if x[0] != digest]
        return True

    def items(self) -> Iterator[tuple[bytes, list]]:
        for stored in self._stored.values():
            yield from stored


_STORE, _WITHDRAW, _ARRIVE = 0, 1, 2
_GROUP = "text_sha256 string, keep_id long, group_size long"


def _index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply changes, sorted by kind, to an index; give what is live at the end."""
    index = CuckooIndex()
    for batch in batches:
        kinds, digests, ids, sizes = (batch.column(k).to_pylist() for k in range(4))
        for kind, text, doc_id, size in zip(kinds, digests, ids, sizes):
            digest = bytes.fromhex(text)
            if kind == _WITHDRAW:
                index.delete(digest)
            elif (record := index.find(digest)) is None:
                index.insert(digest, [doc_id, size])
            else:
                if doc_id is not None and (record[0] is None or doc_id > record[0]):
                    record[0] = doc_id
                record[1] += size
    rows: list[tuple] = []
    for digest, (doc_id, size) in index.items():
        rows.append((digest.hex(), doc_id, size))
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    digests, ids, sizes = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.string()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())],
        ["text_sha256", "keep_id", "group_size"],
    )


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of each text with A-Z lower-cased; null counts as empty."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))


def update_index(arrivals: DataFrame, stored: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Live texts after a batch: (text_sha256, keep_id, group_size).

    ``arrivals`` has (doc_id, text_sha256); ``stored`` is an earlier result of
    this function; ``withdrawn`` has text_sha256 of texts to forget first, so
    that a later arrival is new again.  Digests in ``withdrawn`` that aren't
    live are ignored.  The largest doc_id of a text is its keep_id.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    changes = (
        arrivals.groupBy("text_sha256", part)
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.lit(_ARRIVE).alias("kind"), "text_sha256", "keep_id", "group_size")
    )
    if stored is not None:
        changes = changes.union(stored.select(F.lit(_STORE), "text_sha256", "keep_id", "group_size"))
    if withdrawn is not None:
        changes = changes.union(
            withdrawn.select(F.lit(_WITHDRAW), "text_sha256", F.lit(None).cast("long"), F.lit(0).cast("long")).distinct()
        )
    changes = reliable_checkpoint(changes)
    session = arrivals.sparkSession
    shards = max(int(session.conf.get("spark.sql.shuffle.partitions")), math.ceil(changes.count() / ROWS_PER_SHARD))
    return changes.repartition(shards, "text_sha256").sortWithinPartitions("kind").mapInArrow(_index_shard, _GROUP)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    is an empty one.  The row with the largest doc_id stays.  Rows that repeat
    that doc_id and text all stay; a null doc_id stays only if its group has
    no other.  An empty table gives an empty result; further columns are
    ignored.
    """
    digests = reliable_checkpoint(text_digests(docs))
    groups = reliable_checkpoint(update_index(digests))
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
