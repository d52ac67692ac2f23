"""Conversion of reply trees into training conversations, one per selected root-to-leaf path.

Ancestors are found by pointer jumping: each self-join doubles the distance covered, so depth d
takes log2(d) joins, on fixed-width rows without text. Once the leaves are scored and ranked, the
same jump tables expand the selected paths into messages, and only then is the text joined in. A
single task never has to hold a whole tree, regardless of its size, only a final conversation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nanvl,
    nullifzero,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from placeledger.llm.chat_template import TURN_END, escape, format_turn_header
from placeledger.llm.running_totals import with_running_total
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.scratch import materialize, materialize_and_measure

# Up to this rank, Spark applies a window group limit before the shuffle. Above it, leaves are
# ranked using range partitioning instead.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def format_reply_trees(
    messages: DataFrame,
    *,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top `branches` paths of each tree, or all paths if `branches` is None.

    `messages` has `tree_id`, `message_id` (unique within its tree), `parent_id`, `role`, `text` and
    `score`. Paths are ranked by mean message score, with ties broken by longest path, then lowest
    leaf id. Returns `tree_id`, `leaf_id`, 1-based `rank`, `score`, `n_turns`, the `formatted` text,
    and `loss_spans`: the `start` and `length` in `formatted` of each text from one of `loss_roles`.

    A null `tree_id` is treated as a regular key. A null or NaN score counts as 0, and a null role
    or text as empty. A message whose parent is null or missing is a root. Messages that have no id,
    are in a cycle or descend from one are excluded. Duplicate ids keep the highest-scoring row,
    with ties broken by ascending parent, role and text. Texts are never truncated, an empty input
    yields no paths, and other columns are ignored.
    """
    if branches is not None and branches < 1:
        raise ValueError("branches must be positive or None")
    nodes = materialize(_deduplicate_messages(messages))
    jump_tables, path_stats = _build_jump_tables(nodes)
    parents = nodes.select(col("parent").alias("node")).distinct()
    leaves = path_stats.join(parents, "node", "anti").select(
        "node", "n_turns", (col("total") / col("n_turns")).alias("score")
    )
    path_nodes = _expand_paths(_select_top_leaves(leaves, branches), jump_tables)
    turns = skew_join(
        path_nodes, _deduplicate_messages(messages, "role", "text"), ["node"], "inner"
    )
    return _format_paths(turns, loss_roles)


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to single-branch trees.

    Every row is kept and replies to the previous row, ordered by turn, then role, nulls last.
    Remaining ties are broken by the text's MD5, so linking rows does not require shuffling text.
    """
    order_by = [asc_nulls_last(column) for column in ("turn", "role", md5("text"))]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    return turns.select(
        col("conv_id").alias("tree_id"), row_number.alias("message_id"), "role", "text"
    ).withColumns({"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)})


def _deduplicate_messages(messages: DataFrame, *carried: str) -> DataFrame:
    """Return one row per `node` with its `parent`, `score` and the `carried` columns.

    `node` and `parent` are both structs of tree id and message id.
    """
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    parent = when(
        parent_id.isNotNull(), struct("tree_id", parent_id.alias("message_id"))
    )
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = struct(-score, parent.alias("parent"), score.alias("score"), *carried)
    return (
        messages.where(isnotnull("message_id"))
        .select(struct("tree_id", "message_id").alias("node"), content.alias("content"))
        .groupBy("node")
        .agg(F.min("content").alias("kept"))
        .select("node", *[f"kept.{column}" for column in ("parent", "score", *carried)])
    )


def _build_jump_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables, plus `n_turns` and `total` score for each node that reaches a root.

    Table i maps each `node` to its 2^i-th ancestor, stored in `above`.
    """
    paths = nodes.selectExpr(
        "node", "parent AS above", "1L AS n_turns", "score AS total"
    )
    jump_tables, completed = [], []
    while True:
        paths, (n_paths, n_active) = materialize_and_measure(
            paths, count("*"), count("above")
        )
        active_paths = paths.where(isnotnull("above"))
        completed.append(paths.where(isnull("above")))
        rooted_paths = reduce(DataFrame.unionByName, completed)
        # In a tree, every join completes at least one path. If none completes, only cycles remain.
        if not n_active or (jump_tables and n_active == n_paths):
            return jump_tables, rooted_paths
        jump_tables.append(active_paths.select("node", "above"))
        ancestor_paths = rooted_paths.unionByName(active_paths).select(
            col("node").alias("above"),
            struct("above", "n_turns", "total").alias("onward"),
        )
        hot_keys = HotKeys.find(active_paths, ["above"], n_active)
        paths = skew_join(active_paths, ancestor_paths, ["above"], hot=hot_keys).select(
            "node",
            "onward.above",
            (col("n_turns") + zeroifnull("onward.n_turns")).alias("n_turns"),
            (col("total") + zeroifnull("onward.total")).alias("total"),
        )


def _select_top_leaves(leaves: DataFrame, branches: int | None) -> DataFrame:
    """Return each tree's top-ranked leaves, each as a `node` and a `path` metadata struct."""
    order_by = (desc("score"), desc("n_turns"), asc("node"))
    leaves = leaves.withColumn("tree_id", col("node.tree_id"))
    if branches is not None and branches <= _WINDOW_GROUP_LIMIT_THRESHOLD:
        rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(*order_by))
        ranked = leaves.withColumn("rank", rank)
    else:
        ranked = with_running_total(
            leaves, "rank", lit(1), order_by, within=["tree_id"]
        )
    if branches is not None:
        ranked = ranked.where(col("rank") <= branches)
    leaf_id = col("node.message_id").alias("leaf_id")
    rank = col("rank").cast("bigint")
    path = struct("tree_id", leaf_id, rank.alias("rank"), "score", "n_turns")
    return ranked.select("node", path.alias("path"))


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return one row per `node` on each `path`, with its `turn` number (1 at the root)."""
    leaf_turns = leaves.withColumn("turn", col("path.n_turns"))
    path_nodes, (n_nodes,) = materialize_and_measure(leaf_turns, count("*"))
    for level, jump_table in enumerate(jump_tables):
        descendants = path_nodes.where(col("turn") > 2**level)
        hot_keys = HotKeys.find(descendants, ["node"], n_nodes)
        ancestors, (n_ancestors,) = materialize_and_measure(
            skew_join(
                descendants, jump_table, ["node"], "inner", hot=hot_keys
            ).selectExpr("above AS node", "path", f"turn - {2**level} AS turn"),
            count("*"),
        )
        path_nodes = path_nodes.unionByName(ancestors)
        n_nodes = n_nodes + n_ancestors
    return path_nodes


def _format_paths(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    turn_parts = turns.select(
        "path",
        "turn",
        col("role").isin(list(loss_roles)).alias("is_learned"),
        format_turn_header(col("role")).alias("header"),
        escape(col("text")).alias("body"),
    )
    window = (
        Window.partitionBy("path")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_and_end_length = length("body") + len(TURN_END)
    start = (
        F.sum(length("header") + body_and_end_length).over(window) - body_and_end_length
    )
    span = struct(start.cast("int").alias("start"), length("body").alias("length"))
    rendered = struct("turn", concat("header", "body", lit(TURN_END)).alias("text"))
    return (
        turn_parts.withColumn("span", when(col("is_learned"), span))
        .groupBy("path")
        .agg(
            array_join(sort_array(collect_list(rendered))["text"], "").alias(
                "formatted"
            ),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .select("path.*", "formatted", "loss_spans")
    )
