"""Format reply trees as training conversations.

Messages point to the message they answer.  Iterative self-joins follow these
links from every leaf to its root, in steps that double, so a thread of n
messages takes about 2 log2(n) joins.  Branches are ranked by score, and each
chosen one is written as one text with marked turns.

In the text ``<|role|>`` opens a turn and ``<|end|>`` closes it.  Inside roles
and messages a backslash stands before ``\\``, ``|`` and, in roles, ``>``, so a
message can hold these marks without being taken for them, and reads back
unchanged.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.words import bound, running
from switchyard.session import checkpoint_root

END = "<|end|>\n"


def _escaped(text: Column, marks: str = "|") -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([\\{marks}])", r"\\$1")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|>])", "$1")


def reply_paths(links: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``links(tree, node, parent)``.

    Returns ``(tree, leaf, node, height)``, where height counts from the leaf.
    A message whose parent is null or absent is a root.  Messages that answer
    each other in a circle have no root and are on no path.
    """
    checkpoint_root(links.sparkSession)
    links = links.distinct()
    up = links.join(links.select("tree", F.col("node").alias("parent")).distinct(), ["tree", "parent"]).select(
        "tree", "node", F.col("parent").alias("above")).checkpoint()
    roots = links.select("tree", "node").distinct().join(up, ["tree", "node"], "left_anti")
    leaves = links.select("tree", "node").distinct().join(
        up.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
    longest = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0

    jumps = [up]  # jumps[k] leads 2**k messages up
    while 2 ** len(jumps) < longest:
        once = jumps[-1]
        twice = once.select("tree", "node", F.col("above").alias("middle")).join(
            once.select("tree", F.col("node").alias("middle"), "above"), ["tree", "middle"]).select("tree", "node", "above")
        twice = twice.checkpoint()
        if twice.isEmpty():
            break
        jumps.append(twice)
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    for k in reversed(range(len(jumps))):
        higher = paths.join(jumps[k], ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("height") + 2**k).alias("height"))
        paths = paths.unionByName(higher).checkpoint()
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def ranked_branches(paths: DataFrame, scores: DataFrame, branches: int | None) -> DataFrame:
    """Rank each tree's paths by the mean score of their messages.

    Ties go to the smaller leaf; null scores count as 0.  ``branches`` keeps
    the best ones of each tree (None: all).  Adds ``rank`` from 1.
    """
    means = paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("branch_score"))
    order = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    ranked = means.withColumn("rank", F.row_number().over(order))
    return ranked if branches is None else ranked.where(F.col("rank") <= branches)


def format_conversations(messages: DataFrame, branches: int | None = None, loss_role: str = "assistant") -> DataFrame:
    """Write every chosen branch of every tree as one conversation.

    ``messages(tree, node, parent, role, text, score)`` has one row per
    message.  Returns ``tree``, ``leaf``, ``rank``, ``branch_score``,
    ``n_turns``, ``conversation`` and ``loss_spans``: the character ranges
    (end exclusive) of the texts by ``loss_role``, which training learns from.

    Null roles and texts count as empty.  Messages without a tree or node id
    belong to no conversation.  Repeated rows of one node are turns of their
    own, in the order of role and text.
    """
    messages = messages.select("tree", "node", "parent", "role", "text", "score").where(
        "tree is not null and node is not null")
    paths = reply_paths(messages.select("tree", "node", "parent"))
    chosen = ranked_branches(paths, messages.select("tree", "node", "score"), branches)
    turns = paths.join(chosen, ["tree", "leaf"]).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    threads = turns.groupBy("tree", "leaf", "rank", "branch_score").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    parts = threads.withColumn("parts", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), _escaped(t["role"], "|>"), F.lit("|>\n")).alias("head"), _escaped(t["text"]).alias("body"),
        (t["role"] == loss_role).alias("learned"))))
    ends = running(F.transform("parts", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)), add)
    spans = bound(ends, lambda e: F.filter(F.transform("parts", lambda p, i: F.when(p["learned"], F.struct(
        (e[i] - len(END) - F.length(p["body"])).cast("int").alias("start"), (e[i] - len(END)).cast("int").alias("end")))),
        lambda s: s.isNotNull()))
    return parts.select(
        "tree", "leaf", "rank", "branch_score", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("conversation"),
        spans.alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they were."""
    turns = F.split(conversation, r"<\|end\|>\n", -1)

    def turn(t):
        head = F.substring_index(t, "|>\n", 1)
        return F.struct(_plain(F.substr(head, F.lit(3))).alias("role"),
                        _plain(F.substr(t, F.length(head) + 4)).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def learned_texts(conversation: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were."""
    return F.transform(loss_spans, lambda s: _plain(F.substring(conversation, s["start"] + 1, s["end"] - s["start"])))


def thread_messages(turns: DataFrame, thread_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                    text_column: str = "text") -> DataFrame:
    """Plain conversations as reply trees: every turn answers the one before.

    Turns without a number come first; ties follow role and text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    numbered = turns.select(F.col(thread_column).alias("tree"), F.col(turn_column).alias("turn"),
                            F.col(role_column).alias("role"), F.col(text_column).alias("text")).withColumn(
                                "node", F.row_number().over(order))
    return numbered.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
                           F.lit(0.0).alias("score"))
