"""How far the sources of a language differ in their words, by count-level bitmaps.

The share p of a term in a source depends only on how often it occurs there,
so two sources are compared by counts, not by terms.  For every source and
count a bitmap marks the terms with that count.  AND of two bitmaps and the
number of bits left give how many terms have one count here and another there;
that number times the divergence of the two shares, summed over all pairs of
counts, is the divergence of the sources.  Terms that a source lacks are the
complement of its bitmaps.

Terms of like frequency are dealt to chunks.  Rare terms have few different
counts and share large chunks; frequent ones, nearly each with a count of its
own, go to small chunks, so that the bitmaps of a chunk stay few or short.  Sums over chunks add
up.  Languages with many sources are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmart.llm.packed import pieces
from shopmart.session import reliable_checkpoint

# Each byte in lower case; 0 for ASCII characters other than letters, which part terms.
_LOWER = np.array([ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(128)] + list(range(128, 256)), dtype=np.uint8)
PARTS = 1_000_000_000
# Terms per chunk: the most, the fewest, and the occurrences of all terms that it may hold in between.
LARGEST_CHUNK, SMALLEST_CHUNK, OCCURRENCES = 4096, 64, 1 << 17
# Sources of one language that a task compares with as many others.
SOURCES = 32
# Bytes of text whose terms are counted at a time; a longer text is counted as a whole.
TEXT_AT_ONCE = 16 << 20


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every term of some texts in turn, and the text each is from."""
    low = _LOWER[data]
    inside = low > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]  # a term never goes on into the next text
    begins = np.flatnonzero(starts)
    letters = np.cumsum(inside)
    ends = np.r_[letters[begins] - 1, letters[-1:]] if len(begins) else np.zeros(1)
    packed = pa.py_buffer(low[inside]), pa.py_buffer(ends.astype(np.int32))
    terms = pa.Array.from_buffers(pa.binary(), len(begins), [None, packed[1], packed[0]])
    return terms.dictionary_encode(), np.searchsorted(offsets, begins, side="right") - 1


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term of each batch."""
    for batch in batches:
        for row, data, offsets in pieces(batch.column(2), TEXT_AT_ONCE):
            terms, text = _terms(data, offsets)
            if not len(terms):
                continue
            groups = pa.StructArray.from_arrays([batch.column(k).slice(row, len(offsets) - 1) for k in (0, 1)], ["lang", "source"])
            known: dict[tuple, int] = {}
            group = np.array([known.setdefault(tuple(g.values()), k) for k, g in enumerate(groups.to_pylist())])
            size, code = len(terms.dictionary), terms.indices.to_numpy().astype(np.int64)
            found, n = np.unique(group[text] * size + code, return_counts=True)
            once = np.sort(text * size + code)
            once = once[np.r_[True, once[1:] != once[:-1]]]
            documents = np.unique(group[once // size] * size + once % size, return_counts=True)[1]
            origin = groups.take(pa.array(found // size))
            yield pa.RecordBatch.from_arrays(
                [*origin.flatten(), terms.dictionary.take(pa.array(found % size)).cast(pa.string()), pa.array(n), pa.array(documents)],
                ["lang", "source", "term", "n", "documents"],
            )


def share(count: Column, all_counts: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / (all_counts + terms)), exactly."""
    above = (count + 1).cast("decimal(38,0)") * F.lit(PARTS)
    return (F.lit(1) + F.call_function("div", above, all_counts + terms)).cast("long")


def _divergences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def chunk_divergences(chunk: pa.Table) -> pa.Table:
    """Summed divergence of each pair of sources over the terms of one chunk.

    Rows are (lang, first, source, zero, term, p, size): a source of the first
    or the second block, its share for absent terms, and a term with its share;
    a row with a null term stands for the source itself and has the number of
    terms in the chunk, those of other blocks included.
    """
    term = chunk.column("term").combine_chunks().dictionary_encode()
    number = term.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    size = pc.max(chunk.column("size")).as_py()
    names = chunk.column("source").combine_chunks().dictionary_encode()
    source, first, p, zero = names.indices.to_numpy(), *(chunk.column(c).to_numpy() for c in ("first", "p", "zero"))
    words = -(-size // 64)
    everything = np.packbits(np.arange(words * 64) < size, bitorder="little").view(np.uint64)

    def bitmaps(side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(source, share, bitmap) for each count that a source of one block has, zero included."""
        own = np.flatnonzero(side & (number >= 0))
        levels, level = np.unique(np.stack([source[own], p[own]]), axis=1, return_inverse=True)
        marks = np.zeros((levels.shape[1], words), dtype=np.uint64)
        np.bitwise_or.at(marks, (level.ravel(), number[own] // 64), np.uint64(1) << (number[own] % 64).astype(np.uint64))
        every = np.flatnonzero(side & (number < 0))
        present = np.zeros((len(names.dictionary), words), dtype=np.uint64)
        np.bitwise_or.at(present, levels[0], marks)
        absent = everything & ~present[source[every]]
        return np.r_[levels[0], source[every]], np.r_[levels[1], zero[every]], np.r_[marks, absent]

    one, other = bitmaps(first), bitmaps(~first)
    total = np.zeros((2, len(names.dictionary), len(names.dictionary)), dtype=np.int64)
    step = max(1, (1 << 22) // max(1, len(other[0]) * words))
    for start in range(0, len(one[0]), step):
        marks = one[2][start : start + step]
        joint = np.bitwise_count(marks[:, None, :] & other[2][None, :, :]).sum(axis=2, dtype=np.int64)
        a, b = np.nonzero(joint)
        terms, a = joint[a, b], a + start
        np.add.at(total[0], (one[0][a], other[0][b]), terms * _divergences(one[1][a], other[1][b]))
        np.add.at(total[1], (other[0][b], one[0][a]), terms * _divergences(other[1][b], one[1][a]))
    ones, others = np.unique(source[first]), np.unique(source[~first])
    pairs = [(x, y, total[0, x, y]) for x in ones for y in others if x != y]
    if chunk.column("apart")[0].as_py():  # a block with itself has both directions already
        pairs += [(y, x, total[1, y, x]) for x in ones for y in others if x != y]
    x, y, value = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
    lang = pa.array([chunk.column("lang")[0].as_py()] * len(x), pa.string())
    return pa.table([lang, names.dictionary.take(pa.array(x)), names.dictionary.take(pa.array(y)), pa.array(value)], ["lang", "source", "item", "value"])


def _chunked(kept: DataFrame) -> DataFrame:
    """``kept`` (lang, term, total) with the chunk of each term."""
    kept = kept.withColumn("band", F.expr("cast(floor(log2(total)) as int)"))
    size = F.greatest(F.lit(SMALLEST_CHUNK), F.least(F.lit(LARGEST_CHUNK), F.lit(OCCURRENCES) / F.pow(F.lit(2), F.col("band") + 1)))
    bands = kept.groupBy("lang", "band").agg(F.count(F.lit(1)).alias("n")).select("lang", "band", F.ceil(F.col("n") / size).alias("chunks"))
    chunk = F.struct("band", F.pmod(F.xxhash64("term"), F.col("chunks")).alias("number"))
    return kept.join(bands, ["lang", "band"]).select("lang", "term", "total", chunk.alias("chunk"))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, from the shares of the terms they have."""
    none = F.lit(None).cast("long")
    terms = counts.select("lang", "source", "zero", "blocks", "block", "term", "p", "chunk", none.alias("size"))
    chunks = terms.select("lang", "chunk", "term").distinct().groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("size"))
    sources = groups.join(chunks, "lang").select(
        "lang", "source", "zero", "blocks", "block", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("p"), "chunk", "size"
    )
    # Blocks i <= j meet once; a block that meets itself takes both sides.
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = terms.union(sources).withColumn("other", meets)
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    rows = rows.withColumn("first", F.explode(F.when(F.expr("low = high"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.expr("block = low")))))
    rows = rows.select("lang", "chunk", "low", "high", "first", "source", "zero", "term", "p", "size", F.expr("low < high").alias("apart"))
    summed = rows.groupBy("lang", "chunk", "low", "high").applyInArrow(chunk_divergences, "lang string, source string, item string, value long")
    return summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): where the sources of each language differ.

    Takes rows (text, lang, source, ...); null counts as '' and further columns
    are ignored.  Terms are runs of letters and characters beyond ASCII, in
    ASCII lower case; a language keeps those in ``min_documents`` of its
    documents or more.  With p the share of a term in a source and q the one
    it is compared with, in parts per billion with one occurrence added for
    each term, a term diverges by floor((p - q)^2 / q).

    Part ``pair`` has every other source of the language with the sum over all
    kept terms, those that occur in neither included; part ``term`` the
    ``top_terms`` terms that a source has more of than its language.  Ranks
    start at 1 per source and part, the largest value first, then by item.
    Repeated rows count each time.  An empty table gives an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, documents long")
    counts = reliable_checkpoint(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
    kept = reliable_checkpoint(_chunked(reliable_checkpoint(kept.where(F.col("documents") >= min_documents).drop("documents"))))
    counts = reliable_checkpoint(counts.drop("documents").join(kept, ["lang", "term"]))

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.fillna(0, ["source_total", "terms", "lang_total"])
    blocks = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / F.lit(SOURCES)).cast("int").alias("blocks"))
    groups = reliable_checkpoint(
        groups.join(blocks, "lang")
        .withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
        .withColumn("zero", F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_total"), F.col("terms"))).otherwise(0))
    )
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("source_total"), F.col("terms")))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(_pairs(shares, groups), ["lang", "source", "item"], "left").fillna(0, ["value"])

    q = share(F.col("total"), F.col("lang_total"), F.col("terms"))
    terms = shares.withColumn("q", q).where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns)
        .union(terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(*columns))
    )
