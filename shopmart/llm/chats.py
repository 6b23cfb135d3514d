r"""Reply trees as training conversations.

Every reply knows its parent.  Self-joins double the distance that replies
look up the tree, so log2(depth) of them give each branch its score; leaves
are ranked by it, and the same jumps, taken back from the longest to the
shortest, list the path from each chosen leaf to its root.

A path is written turn by turn as ``<|im_start|>role\ntext<|im_end|>\n``.
Control strings inside texts get a backslash after their first character (one
more if they have some), which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmart.session import reliable_checkpoint

START, END = "<|im_start|>", "<|im_end|>"
# What follows the first character of a control string, of this template or a common other one.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Reply rows of plain conversations (conv_id, turn, role, text), each turn answering the one before.

    Turns that share a number follow one another by role and text; a missing
    number comes first.
    """
    rows = reliable_checkpoint(
        conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.monotonically_increasing_id())
    )
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text", "node")
    return rows.select("conv_id", "node", F.lag("node").over(order).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, leaf, depth, role, text): the turns of the best root-to-leaf paths of each tree.

    ``replies`` has (conv_id, node, parent, role, text, score) with ``node``
    unique over all trees.  Branches rank by the mean score of their replies,
    longer ones and then the smaller leaf first.  A reply whose parent is
    missing is a root; replies that are their own ancestors belong to no path.
    """
    replies = reliable_checkpoint(replies.select("conv_id", "node", "parent", "role", "text", "score"))
    known = replies.select(F.col("node").alias("known"))
    ups = reliable_checkpoint(
        replies.join(known, F.col("parent") == F.col("known"), "left")
        .select("node", F.col("known").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth"))
    )
    jumps, reach, n = [], 1, replies.count()
    while ups.where("up is not null").limit(1).count() and reach <= 2 * n:
        climbing = ups.where("up is not null")
        jumps.append(climbing.select("node", "up"))
        above = ups.select(F.col("node").alias("via"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("further"))
        climbed = climbing.join(above, F.col("up") == F.col("via")).select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth"),
        )
        ups = reliable_checkpoint(ups.where("up is null").union(climbed))
        reach *= 2
    depths = ups.where("up is null").select("node", "total", "depth")
    parents = replies.select(F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = replies.select("conv_id", "node").join(parents, "node", "left_anti").join(depths, "node")
    rank = W.partitionBy("conv_id").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "node")
    path = reliable_checkpoint(
        leaves.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches).select(F.col("node").alias("leaf"), "node")
    )
    for jump in reversed(jumps):
        path = reliable_checkpoint(path.union(path.join(jump, "node").select("leaf", F.col("up").alias("node"))))
    return path.join(replies, "node").join(depths.select("node", "depth"), "node").select("conv_id", "leaf", "depth", "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """(conv_id, leaf, formatted, loss_mask): one conversation per path.

    ``loss_mask`` lists (start, end) of the assistant texts in ``formatted``, in
    characters.  A null text is empty, a null role too; a line break in a role
    becomes a space.
    """
    role = escaped(F.translate(F.coalesce("role", F.lit("")), "\n", " "))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    before = W.partitionBy("leaf").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    turns = paths.select("conv_id", "leaf", "depth", "role", head.alias("head"), body.alias("body"))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END + "\n"))).withColumn(
        "start", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head")
    )
    span = F.when(F.col("role") == "assistant", F.struct("start", (F.col("start") + F.char_length("body")).alias("end")))
    return turns.groupBy("conv_id", "leaf").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("depth", "piece"))), lambda x: x["piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_mask"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``loss_text``, both parsed from the written conversation."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda x: F.struct(
            unescaped(F.substring(F.substring_index(x, "\n", 1), F.lit(len(START) + 1), F.char_length(x))).alias("role"),
            unescaped(F.substring(x, F.instr(x, "\n") + 1, F.char_length(x))).alias("text"),
        ),
    )
    under_loss = F.transform(
        "loss_mask",
        lambda m: unescaped(F.substring(F.col("formatted"), (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int"))),
    )
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(under_loss, ""))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and report what reading them back gives.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars),
    one row per conversation.
    """
    back = read_back(format_paths(best_paths(turns_as_replies(conversations))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
