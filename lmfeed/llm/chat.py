"""Convert reply trees into training conversations with a loss mask.

The messages table has columns ``conv_id, message_id, parent_id, role, text, score``. A message with
no parent is a root, one with no replies is a leaf, and each root-to-leaf path is a branch.
Branches are found and ranked using only ids and scores, and the text is then shuffled once.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.arrays import iter_utf8_bytes
from lmfeed.llm.columns import broadcast_if_small
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.ordering import latest_per_key
from lmfeed.session import materialize

# Chat template for one turn: <|im_start|>{role}\n{text}<|im_end|>\n
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Control tokens in this and other common templates are "<" or "[" followed by this pattern.
# Escaping inserts an extra backslash between the two, which is reversible and affects nothing else.
_CONTROL_TAIL = r"(?=\\*+(?:\||/?s>|/?INST\]|/?SYS>>))"
_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)

# Larger conversations are pruned to the selected branches before their text is sent to one task.
LARGE_TREE_ROWS = 4096

# Wrapping conv_id in a struct makes the join key null-safe.
_TREE_KEY_EXPR = "struct(conv_id) AS tree"
_MESSAGE_KEY = ["tree", "message_id"]
_LAST_TURN = (1 << 63) - 1


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TAIL}", r"$1\\")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\{_CONTROL_TAIL}", r"\1", text)


def format_conversations(
    messages: DataFrame, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` branches of each conversation, ranked by mean message score.

    Returns ``conv_id, branch`` (1-based), ``leaf_id, score, n_turns, formatted, loss_spans``. The
    spans locate the ``loss_role`` texts in ``formatted``, as end-exclusive code point offsets.

    Ties are broken by longest branch, then smallest leaf id. Null and NaN scores are ignored, and
    unscored branches rank last. A null role or text is treated as empty; text is never truncated.
    Null is a valid ``conv_id``. Rows are deduplicated by ``message_id``, keeping the highest score,
    and rows with a null ``message_id`` are dropped. A message whose parent is missing is a root.
    Reply cycles have no root and produce no branch. Other columns are ignored, and empty input
    produces empty output.
    """
    messages = messages.filter("message_id IS NOT NULL").selectExpr(
        _TREE_KEY_EXPR,
        "message_id",
        "parent_id",
        "nanvl(double(score), NULL) AS score",
        "role",
        "text",
    )
    precedence = ["score", "parent_id", "role", "text"]
    nodes = latest_per_key(messages.drop("role", "text"), _MESSAGE_KEY, precedence[:2])
    steps = materialize(_select_top_branches(nodes, branches))

    tree_sizes = messages.groupBy(F.xxhash64("tree").alias("large")).count()
    large_trees = materialize(
        tree_sizes.filter(F.col("count") > LARGE_TREE_ROWS).select("large")
    )
    large_trees = broadcast_if_small(large_trees)
    is_large = F.xxhash64("tree") == F.col("large")
    deduped = latest_per_key(
        messages.join(large_trees, is_large, "left_semi"), _MESSAGE_KEY, precedence
    )
    pruned = deduped.join(steps, _MESSAGE_KEY, "left_semi")
    rows = messages.join(large_trees, is_large, "left_anti").unionByName(pruned)
    ranked = _place(rows, steps, [F.desc(name) for name in precedence])
    return _render(ranked.filter("place = 1"), loss_role)


def format_turns(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format linear conversations from a table of ``conv_id, turn, role, text``.

    Each turn replies to the previous one. Output and edge cases match ``format_conversations``,
    except that every row is rendered: ties on ``turn`` are ordered by role, then text, nulls last.
    """
    rows = turns.selectExpr(
        _TREE_KEY_EXPR,
        f"coalesce(bigint(turn), {_LAST_TURN}) AS message_id",
        "turn",
        "role",
        "text",
    )
    prev_id = F.lag("message_id").over(Window.partitionBy("tree").orderBy("message_id"))
    replies = rows.select(
        *_MESSAGE_KEY, prev_id.alias("parent_id"), F.lit(0.0).alias("score")
    )
    steps = _select_top_branches(
        replies.filter("NOT parent_id <=> message_id"), branches=1
    )
    sort_cols = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    return _render(_place(rows, steps, sort_cols), loss_role)


def _select_top_branches(nodes: DataFrame, branches: int) -> DataFrame:
    """Return ``tree, message_id, step`` for each message on each top-ranked branch.

    ``nodes`` must have one row per message, with ``parent_id`` and ``score`` but no text.
    """
    paths = materialize(_build_ancestor_paths(materialize(nodes)))
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    top_branches = (
        paths.groupBy("tree", "leaf_id")
        .agg(
            *named(score="avg(score)", length="count_if(present)", rooted="max(is_top)")
        )
        .filter("rooted")
        .withColumn(
            "score", F.round("score", 9)
        )  # Keep float summation order from breaking ties
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
    )
    return (
        paths.drop("score")
        .join(materialize(top_branches), ["tree", "leaf_id"])
        .select(
            *_MESSAGE_KEY,
            F.struct("branch", "leaf_id", "score", "height").alias("step"),
        )
    )


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return ``leaf_id, message_id, height, score`` for each leaf and each of its ancestors.

    A path ends (``is_top``) at a message with no parent or at a parent that is not ``present``.
    Uses pointer jumping: ``jumps`` maps each message to its ancestor ``stride`` levels up. Each
    self-join doubles the stride and the known part of every path, so depth d takes log2(d) joins.
    """
    columns = ["tree", "origin", "target", "height", "on_path"]
    parents = nodes.selectExpr("tree", "parent_id AS message_id").distinct()
    leaves = materialize(
        nodes.select(_MESSAGE_KEY).join(parents, _MESSAGE_KEY, "left_anti")
    )
    leaves = leaves.selectExpr(*_MESSAGE_KEY, "message_id", "0L", "true")
    replies = nodes.filter("parent_id IS NOT NULL").selectExpr(
        *_MESSAGE_KEY, "parent_id", "1L", "false"
    )
    path_parts = [leaves.toDF(*columns)]
    jumps = replies.toDF(*columns)
    stride = 1
    # An acyclic path cannot be longer than the largest tree, so this bound only stops cycles.
    max_tree_size = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while stride <= max_tree_size and not jumps.isEmpty():
        next_hops = jumps.selectExpr("tree", "origin AS target", "target AS landing")
        edges = materialize(
            reduce(DataFrame.union, path_parts, jumps)
            .join(next_hops, ["tree", "target"])
            .selectExpr("tree", "origin", "landing", f"height + {stride}", "on_path")
            .toDF(*columns)
        )
        path_parts.append(edges.filter("on_path"))
        jumps = edges.filter("NOT on_path")
        stride = stride * 2
    return (
        reduce(DataFrame.union, path_parts)
        .selectExpr("tree", "origin AS leaf_id", "target AS message_id", "height")
        .join(nodes.withColumn("present", F.lit(True)), _MESSAGE_KEY, "left")
        .withColumn("is_top", F.isnull("parent_id"))
        .drop("parent_id")
    )


def _place(rows: DataFrame, steps: DataFrame, order: list[Column]) -> DataFrame:
    """Emit each row once per branch that uses it, with its rank within the message as ``place``.

    This is the only shuffle of the text. A join would partition by message and need a second one.
    """
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    return (
        rows.unionByName(steps, allowMissingColumns=True)
        .repartition("tree")
        .withColumn("steps", F.collect_list("step").over(message_window))
        .filter("step IS NULL")
        .withColumn("place", F.row_number().over(message_window.orderBy(*order)))
        .select("tree", "place", "role", "text", F.inline("steps"))
    )


def _render(turns: DataFrame, loss_role: str) -> DataFrame:
    """Render each branch's turns from root to leaf. Roles are URL-encoded to stay on one line."""
    branch_window = Window.partitionBy("tree", "leaf_id").orderBy(
        F.desc("height"), "place"
    )
    turn = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "text", F.lit(TURN_END)
    )
    text_end = F.sum(F.length("whole")).over(branch_window) - len(TURN_END)
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "whole")))
    loss_spans = F.collect_list(F.when(F.col("role") == loss_role, span))
    return (
        turns.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
        )
        .withColumn("text", escape(F.col("text")))
        .withColumn("whole", turn)
        .withColumn("end", text_end)
        .groupBy("tree", "leaf_id", "branch", "score")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["whole"], "").alias("formatted"),
            F.sort_array(loss_spans).alias("loss_spans"),
        )
        .select(
            "tree.conv_id",
            "branch",
            "leaf_id",
            "score",
            "n_turns",
            "formatted",
            "loss_spans",
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add unescaped ``turns`` and ``loss_text``, using only ``formatted`` and ``loss_spans``."""
    prepare_tasks(conversations.sparkSession)
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    result_type = pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()})

    @F.arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def parse(formatted: pa.Array, loss_spans: pa.Array) -> pa.Array:
        rows = []
        for raw, spans in zip(iter_utf8_bytes(formatted), loss_spans.to_pylist()):
            decoded = raw.decode(errors="replace")
            turns = [
                (unquote_plus(role), unescape(text))
                for role, text in _TURN.findall(decoded)
            ]
            rows.append(
                (
                    turns,
                    "".join(unescape(decoded[s["start"] : s["end"]]) for s in spans),
                )
            )
        return pa.array(rows, result_type)

    parsed = parse("formatted", "loss_spans")
    return conversations.withColumns({name: parsed[name] for name in result_type.names})
