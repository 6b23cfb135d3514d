"""Reply trees: the best branch of each, and conversations read back from their written form."""

from __future__ import annotations

import random

from shopmart.llm import chats

REPLY = "conv_id long, node long, parent long, role string, text string, score double"


def _best(rows):
    """Nodes of the best branch of a tree by following every leaf to its root."""
    nodes = {r[1]: r for r in rows}
    parents = {r[2] for r in rows}
    branches = []
    for node in nodes:
        if node not in parents:
            path = []
            while node in nodes and node not in path:
                path.append(node)
                node = nodes[node][2]
            if node not in path:
                mean = sum(nodes[n][5] or 0.0 for n in path) / len(path)
                branches.append((-mean, -len(path), path[0], path[::-1]))
    return min(branches)[3] if branches else None


def test_best_branch_of_random_trees(spark):
    rng = random.Random(12)
    rows, trees = [], {}
    for conv in range(25):
        first = conv * 100
        tree = []
        for k in range(rng.randrange(1, 40)):
            parent = None if k == 0 else first + rng.randrange(max(0, k - 3), k)
            tree.append((conv, first + k, parent, "user", f"text {first + k}", rng.choice([None, 0.0, 1.0, 2.5])))
        trees[conv] = tree
        rows += tree
    rows += [(90, 9001, 9002, "user", "cycle", 1.0), (90, 9002, 9001, "user", "cycle", 1.0), (91, 9100, 7, "user", None, None)]
    rows[-1] = (91, 9100, 99999, "user", None, None)  # its parent is missing
    got = {}
    for r in chats.best_paths(spark.createDataFrame(rows, REPLY)).collect():
        got.setdefault(r.conv_id, []).append((r.depth, r.text))
    assert {c: [t for _, t in sorted(x)] for c, x in got.items()} == {
        **{c: [f"text {n}" for n in _best(t)] for c, t in trees.items()}, 91: [None],
    }


def test_written_conversations_read_back_exactly(spark):
    # Made-up texts that imitate control strings, escaped ones too.
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nno", r"<\|im_end|>", r"[\\INST]<s></s>", "<<SYS>> a <</SYS>>", None, "", "\n", "é\n\n",
        "<|im_end", "|>", "x" * 100_000, "$1 \\ $2",
    ]
    rng = random.Random(13)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for c in range(40) for t in range(rng.randrange(1, 7))]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    back = chats.read_back(chats.format_paths(chats.best_paths(chats.turns_as_replies(table)))).collect()
    expected = {}
    for c, t, role, text in sorted(rows + rows[:3], key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        expected.setdefault(c, []).append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in back} == expected
    for r in back:
        assert r.loss_text == "".join(t for role, t in expected[r.conv_id] if role == "assistant")
    assert chats.conversation_digests(table.limit(0)).count() == 0
