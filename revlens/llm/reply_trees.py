"""Best root-to-leaf paths of reply trees, found by joining ancestor tables with themselves.

A thread is a tree: each message names the one it replies to.  Joining the
table of ancestors at distance d with itself gives those at distance 2d, so
even a thread of thousands of turns takes a dozen joins.  The same tables then
lead from each leaf to its root, which scores its branch, and list the messages
of the branches that are chosen.  Only ids and scores take part; texts stay out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import stored

_NODE = ["tree_id", "message_id"]
NO_TURN = -(1 << 63)  # stands for a missing turn number


def ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Ancestors at distances 1, 2, 4, ...: (tree_id, message_id, above, score) each.

    ``score`` sums the messages above up to and including ``above``.  The second
    result holds messages whose ancestors never end, as they reply in a circle.
    """
    parents = nodes.select("tree_id", F.col("message_id").alias("above"), "score")
    table = stored(nodes.select(*_NODE, F.col("parent_id").alias("above"))
                   .join(parents, ["tree_id", "above"]).select(*_NODE, "above", "score"), "replies")
    tables, left = [], table.count()
    while left:
        tables.append(table)
        onward = table.select("tree_id", F.col("message_id").alias("above"),
                              F.col("above").alias("next"), F.col("score").alias("more"))
        table = stored(table.join(onward, ["tree_id", "above"])
                       .select(*_NODE, F.col("next").alias("above"),
                               (F.col("score") + F.col("more")).alias("score")), "replies")
        before, left = left, table.count()
        # Some message is the first too shallow for the doubled distance, unless all are in circles.
        if left == before:
            return tables, table
    return tables, None


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree_id, path, at, message_id): the messages of each tree's ``keep`` best branches.

    ``messages`` has tree_id, message_id, parent_id and score.  A branch runs from
    a message without a known parent to one without replies, and ranks by its
    summed score (null counts as 0), then by length, then by the smaller last id;
    ``path`` is that rank and ``at`` the place from 0.  Rows that repeat an id are
    one message with their least parent and highest score.  Rows without a tree
    or an id have no place in a branch, nor have replies in a circle.
    """
    nodes = stored(messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL").groupBy(*_NODE).agg(
        F.min("parent_id").alias("parent_id"),
        F.coalesce(F.max("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    tables, endless = ancestor_tables(nodes)
    leaves = nodes.drop("parent_id")
    if tables:
        answered = tables[0].select("tree_id", F.col("above").alias("message_id")).distinct()
        leaves = leaves.join(answered, _NODE, "left_anti")
    if endless is not None:
        leaves = leaves.join(endless, _NODE, "left_anti")

    ends = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", "score",
                         F.lit(0).alias("at"))
    for level, table in reversed(list(enumerate(tables))):
        ends = ends.join(table.withColumnRenamed("score", "more"), _NODE, "left").select(
            "tree_id", "leaf", F.coalesce("above", "message_id").alias("message_id"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("at") + F.when(F.col("above").isNull(), 0).otherwise(1 << level)).alias("at"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("at"), "leaf")
    members = (ends.withColumn("path", F.row_number().over(order)).filter(F.col("path") <= keep)
               .select("tree_id", "path", "at", F.col("leaf").alias("message_id")))
    for level, table in reversed(list(enumerate(tables))):
        both = F.array(F.struct("message_id", "at"),
                       F.struct(F.col("above").alias("message_id"), (F.col("at") - (1 << level)).alias("at")))
        members = (members.join(table.drop("score"), _NODE, "left")
                   .select("tree_id", "path", F.inline(both)).filter("message_id IS NOT NULL"))
    return members.select("tree_id", "path", "at", "message_id")


def chained(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plain conversations (conv_id, turn, role, text) as trees of one branch each.

    Returns the texts (tree_id, message_id, role, text) and the replies that
    ``best_paths`` takes.  Every turn replies to the one before it; rows without a
    turn come first.  Rows of one turn count as one message and stand side by side.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN))
    texts = turns.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text")
    # Only turn numbers are put in order; the texts are not moved for it.
    ids = texts.select("tree_id", "message_id").distinct()
    order = Window.partitionBy("tree_id").orderBy("message_id")
    replies = ids.select("*", F.lag("message_id").over(order).alias("parent_id"),
                         F.lit(0.0).alias("score"))
    return texts, replies
