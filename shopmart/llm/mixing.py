"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in equal blocks of words.  Sources receive whole numbers
of blocks by highest quotients of their targets, each source's blocks are
dealt to its shards in the same way, and a shard fills its quota from its
documents in a seeded order.  Everything is DataFrame operations; running sums
stay within one shard of one source, so a source with a third of all rows is
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmart.llm.text import WORD, word_count
from shopmart.session import reliable_checkpoint

BLOCK_WORDS = 20
DOCS_PER_SHARD = 1000
MAX_SHARDS = 4096


def sainte_lague(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """(group, party, won): the ``seats`` of each group dealt by the quotients votes / (2k - 1).

    ``seats`` holds one value per group.  With n parties, every seat above the
    divisor total / (seats - n/2) is certain and none lies below
    total / (seats + n/2), so only about 2n quotients per group are ranked,
    however many seats there are.  Ties go to the smaller party, null last.
    Parties without votes win none.
    """
    per_group = W.partitionBy(group)
    running = parties.where(F.col(votes) > 0).select(
        group, party, F.col(votes).cast("double").alias("v"), F.col(seats).cast("double").alias("n_seats"),
        F.sum(F.col(votes).cast("double")).over(per_group).alias("total"),
        (F.count(F.lit(1)).over(per_group) / 2).alias("slack"),
    )

    def at(divisors: Column) -> Column:
        return F.floor(F.col("v") * F.greatest(divisors, F.lit(0.0)) / F.col("total") + 0.5)

    bounds = running.select(
        "*",
        F.greatest(at(F.col("n_seats") - F.col("slack")) - 1, F.lit(0)).alias("sure"),
        (at(F.col("n_seats") + F.col("slack")) + 1).alias("most"),
    ).withColumn("open", F.col("n_seats") - F.sum("sure").over(per_group))
    ranked = bounds.select(
        group, party, "v", "open", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("k")
    ).withColumn(
        "place",
        F.row_number().over(
            per_group.orderBy((F.col("v") / (2 * F.col("k") - 1)).desc(), F.col(party).asc_nulls_last(), "k")
        ),
    )
    extra = ranked.where(F.col("place") <= F.col("open")).groupBy(group, party).agg(F.count(F.lit(1)).alias("more"))
    won = bounds.select(F.col(group).alias("__group"), F.col(party).alias("__party"), "sure")
    return won.join(
        extra, F.col("__group").eqNullSafe(F.col(group)) & F.col("__party").eqNullSafe(F.col(party)), "left"
    ).select(
        F.col("__group").alias(group), F.col("__party").alias(party),
        (F.col("sure") + F.coalesce("more", F.lit(0))).cast("long").alias("won"),
    )


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``sources`` (source, source_size, ...) with the words each should give.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words; a target stops at ``most`` times its source,
    and what is left over goes to the others by weight.
    """
    everything = W.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * most)
    # Sources that reach their limit first come first; the level is the share
    # per weight once all sources before this one are full.
    order = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) * share - full) / F.sum("weight").over(
        order.rowsBetween(0, W.unboundedFollowing)
    )
    return weighed.withColumn("level", level).withColumn(
        "target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    ).drop("weight", "most", "level")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    docs_per_shard: int = DOCS_PER_SHARD,
    seed: int = 42,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken, text_key) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0), ``taken`` the words that
    the mix takes from the row, repeats included and ``most`` times its size at
    most.  A null source is a source of its own.  The same rows give the same
    mix in any order; rows that are equal in doc_id and size are
    interchangeable.  An empty table gives an empty mix.
    """
    sizes = reliable_checkpoint(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = source_targets(sources, weights, share, most).withColumn(
        "shards", F.least(F.ceil(F.col("n_docs") / docs_per_shard), F.lit(MAX_SHARDS))
    ).withColumn("everything", F.lit(0))
    sources = reliable_checkpoint(
        sources.withColumn("seats", F.round(F.sum("target").over(W.partitionBy("everything")) / block_words))
    )
    blocks = sainte_lague(sources, "everything", "source", "target", "seats").select(
        F.col("source").alias("winner"), "won"
    )
    sources = reliable_checkpoint(
        sources.join(blocks, F.col("source").eqNullSafe(F.col("winner")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "shards", F.coalesce("won", F.lit(0)).alias("blocks")
        )
    )
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))
    )
    shards = placed.groupBy("of", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
    quotas = sainte_lague(shards, "of", "shard", "words", "blocks").select(
        F.col("of").alias("quota_of"), F.col("shard").alias("quota_shard"), "won"
    )
    shard = W.partitionBy("of", "shard")
    line = shard.orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size", "text_key")
    lined_up = placed.withColumn("words", F.sum("size").over(shard)).withColumn(
        "before", F.coalesce(F.sum("size").over(line.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    )
    quota = F.least(F.coalesce("won", F.lit(0)) * block_words, F.col("words") * most)
    # The quota runs over the shard's words from the start, again and again.
    rounds = F.coalesce(F.expr("quota div nullif(words, 0)"), F.lit(0))
    rest = F.col("quota") - rounds * F.col("words")
    return (
        lined_up.join(
            quotas,
            F.col("of").eqNullSafe(F.col("quota_of")) & (F.col("shard") == F.col("quota_shard")),
            "left",
        )
        .withColumn("quota", quota)
        .select(
            "doc_id", "size", "source_size", "target",
            (rounds * F.col("size") + F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size")))
            .cast("long").alias("taken"),
            "text_key",
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, cut where its share ends.

    Adds ``copy`` (1, 2, ...) and ``taken`` (words of this copy) to the columns
    of ``docs``, replacing columns of these names.  Documents without words
    are not part of a mix.  Rows that are equal in doc_id and text all get the
    largest share of any of them.
    """
    plan = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id", "text_key").agg(
        F.max("taken").alias("__taken"), F.max("size").alias("__size")
    ).withColumnsRenamed({"doc_id": "__id", "text_key": "__key"})
    columns = [c for c in docs.columns if c.lower() not in ("copy", "taken")]
    copies = docs.select(*columns).join(
        plan, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))))
    taken = F.least(F.col("__taken") - (F.col("copy") - 1) * F.col("__size"), F.col("__size"))
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.when(taken == F.col("__size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), taken.cast("int")), "")
    )
    return copies.select(
        *[cut.alias(c) if c == "text" else F.col(c) for c in columns], "copy", taken.alias("taken")
    )
