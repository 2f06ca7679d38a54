"""Select root-to-leaf paths in reply trees using binary lifting with self-joins.

The upward pass computes each message's ancestor at distance 1, 2, 4, ... and the cumulative score
along that path, which is used to rank all branches. The downward pass reuses those tables to expand
the selected leaves into full paths. A tree of depth d takes about log2(d) joins per pass, and none
of them shuffle message text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.operators.staging import materialize

MESSAGE_KEYS = ["conv_id", "message_id"]
BRANCH_KEYS = ["conv_id", "branch_rank", "branch_score"]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat logs (conv_id, turn, role, text) to trees, linking each row to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    message_id = F.row_number().over(turn_window).alias("message_id")
    messages = turns.select("conv_id", message_id, "role", "text")
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return messages.withColumns({"parent_id": parent_id, "score": F.lit(0.0)})


def select_top_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the turns of the top `per_tree` root-to-leaf paths in each conversation.

    `messages` has conv_id, message_id, parent_id, role, text and score. Each result row has the
    `BRANCH_KEYS` columns, a zero-based `position`, role and text. Branches are ranked by mean
    message score, treating null as 0. Ties go to the longer branch, then to the smaller leaf id.

    A message whose parent is null or missing is a root. Rows with the same ids are deduplicated by
    keeping the minimum (parent_id, score, role, text). Rows with a null id, and those in or below a
    cycle, are excluded. Empty input produces an empty result.
    """
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    min_message = F.min(F.struct("parent_id", score.alias("score"), "role", "text"))
    deduplicated = materialize(
        messages.dropna(subset=MESSAGE_KEYS)
        .groupBy(*MESSAGE_KEYS)
        .agg(min_message.alias("message"))
        .select(*MESSAGE_KEYS, "message.*")
    )
    *jump_tables, path_totals = _build_ancestor_levels(deduplicated)
    parents = deduplicated.select("conv_id", F.col("parent_id").alias("message_id"))
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    paths = (
        path_totals.filter(F.col("ancestor").isNull())
        .join(parents, MESSAGE_KEYS, "left_anti")
        .withColumn("branch_score", F.col("score") / F.col("length"))
        .withColumn("branch_rank", F.row_number().over(rank_window))
        .filter(F.col("branch_rank") <= per_tree)
        .select(*BRANCH_KEYS, "message_id", (F.col("length") - 1).alias("position"))
    )
    for jump_table in reversed(jump_tables):
        current = F.struct("message_id", "position")
        ancestor = record(
            message_id="ancestor", position=F.col("position") - F.col("length")
        )
        paths = (
            paths.join(
                jump_table.filter(F.col("ancestor").isNotNull()), MESSAGE_KEYS, "left"
            )
            .select(*BRANCH_KEYS, F.inline(F.array(current, ancestor)))
            .filter(F.col("position") >= 0)
        )
    return paths.join(deduplicated, MESSAGE_KEYS).select(
        *BRANCH_KEYS, "position", "role", "text"
    )


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build the jump tables for binary lifting.

    Level k summarizes each message's path of up to 2 ** k messages and holds the next `ancestor`.
    """
    ancestor = F.col("parent_id").alias("ancestor")
    length = F.lit(1).cast("long").alias("length")
    levels = [messages.select(*MESSAGE_KEYS, ancestor, length, "score")]
    pending_count = None
    while True:
        level = levels[-1]
        pending = level.filter(F.col("ancestor").isNotNull())
        previous_count = pending_count
        pending_count = pending.count()
        # Each level completes at least one path while any can still reach a root, so an unchanged
        # count means that the remaining paths all lead into cycles.
        if pending_count in (0, previous_count):
            return levels
        ancestors = level.toDF(
            "conv_id", "ancestor", "next_ancestor", "more_length", "more_score"
        )
        extended = pending.join(ancestors, ["conv_id", "ancestor"], "left").select(
            *MESSAGE_KEYS,
            "next_ancestor",
            F.col("length") + F.coalesce("more_length", F.lit(0)),
            F.col("score") + F.coalesce("more_score", F.lit(0.0)),
        )
        levels.append(
            materialize(level.filter(F.col("ancestor").isNull()).union(extended))
        )
