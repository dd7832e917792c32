"""Parse and validate raw JSON Lines shards, assign example IDs and infer shard schemas.

``lines`` has ``shard``, ``line_no`` and ``raw_line``. Duplicate rows are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lmfeed.functions.json_objects import object_members, text_member
from lmfeed.functions.sql import named
from lmfeed.operators.examples import TEXT_COLUMNS, TRAINING_COLUMNS
from lmfeed.operators.ordering import with_block_offsets
from lmfeed.operators.partitioning import repartition_if_needed, task_count
from lmfeed.session import materialize

# Number of consecutive shard lines per block. Each block is numbered by a single task.
LINES_PER_BLOCK = 1 << 17


@dataclass(frozen=True)
class ParsedLines:
    texts: DataFrame  # example_id, shard, line_no and text of each accepted line
    rejected: DataFrame  # shard, line_no and raw_line of each invalid, non-blank line
    text_member: str  # the JSON field that the texts are read from


def parse_json_lines(lines: DataFrame) -> ParsedLines:
    """Accept lines that contain one JSON object with usable text, and assign IDs starting at 0.

    ``code`` and ``content`` must each be a string, null or absent. The text field is chosen
    once for all lines: ``code`` if any accepted line has it, else ``content``. IDs are ordered by
    shard name and line number. For large inputs, the texts are shuffled once by block, and that
    partitioning is reused for deduplication, row numbering and the join to the block offsets.
    """
    block_key = ["shard", "block"]
    line_key = ["shard", "line_no", "digest"]
    parsed = materialize(
        repartition_if_needed(
            lines.select("shard", "line_no", "raw_line"), "shard", "line_no"
        )
        .filter(r"btrim(raw_line, ' \t') != ''")
        .withColumn("member", text_member(lines.sparkSession, "raw_line", TEXT_COLUMNS))
        .selectExpr(
            "shard",
            "line_no",
            f"line_no div {LINES_PER_BLOCK} AS block",
            "xxhash64(raw_line) AS digest",
            "member.accepted",
            "member.choice",
            "if(member.accepted, member.text, raw_line) AS text",
        )
    )
    accepted = parsed.filter("accepted")
    text_field_index = accepted.selectExpr(
        f"coalesce(min(choice), {len(TEXT_COLUMNS) - 1})"
    ).first()[0]
    block_sizes = accepted.groupBy(*block_key).agg(
        *named(_size="count(DISTINCT line_no, digest)")
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY shard, block ORDER BY line_no, digest)"
    )
    texts = (
        accepted.repartition(task_count(lines.sparkSession), *block_key)
        .distinct()
        .selectExpr("*", f"{row_number_expr} AS place")
        .join(with_block_offsets(block_sizes, block_key), block_key)
        .selectExpr(
            "_start + place - 1 AS example_id",
            "shard",
            "line_no",
            f"if(choice = {text_field_index}, text, NULL) AS text",
        )
    )
    rejected = (
        parsed.filter("NOT accepted")
        .selectExpr(*line_key, "text AS raw_line")
        .distinct()
    )
    return ParsedLines(texts, rejected.drop("digest"), TEXT_COLUMNS[text_field_index])


def shard_schemas(lines: DataFrame) -> DataFrame:
    """Return each shard's field names in order of first appearance, and how it would be prepared.

    A shard is ``pretokenized`` if it has ``input_ids``; otherwise ``text_column`` is the field
    that would be encoded. It is ``usable`` if it has such a field or all training columns.
    """
    field_stats = (
        repartition_if_needed(lines)
        .select(
            "shard",
            "line_no",
            object_members(lines.sparkSession, "raw_line").alias("m"),
        )
        .distinct()
        .selectExpr(
            "shard", "line_no", "m IS NOT NULL AS is_object", "posexplode_outer(m)"
        )
        .groupBy("shard", "col.name")
        .agg(
            *named(
                # Count each line once: under its first field, or a null name if it has none.
                lines="count_if(coalesce(pos, 0) = 0)",
                objects="count_if(coalesce(pos, 0) = 0 AND is_object)",
                first_line="min(line_no)",
                first_place="min_by(pos, line_no)",
                holds_string="bool_or(col.is_string)",
            )
        )
    )
    field_expr = (
        "if(name IS NULL, NULL, struct(first_line, first_place, name, holds_string))"
    )
    shards = field_stats.groupBy("shard").agg(
        *named(
            line_count="sum(lines)",
            object_count="sum(objects)",
            members=f"sort_array(collect_list({field_expr}))",
        )
    )

    def has_field(name: str) -> str:
        return f"array_contains(members.name, '{name}')"

    return shards.select(
        "shard",
        "line_count",
        "object_count",
        *named(
            member_names="members.name",
            pretokenized=has_field("input_ids"),
            text_column=f"""CASE
                WHEN pretokenized THEN NULL
                {" ".join(f"WHEN {has_field(name)} THEN '{name}'" for name in TEXT_COLUMNS)}
                ELSE get(filter(members, m -> m.holds_string), 0).name
            END""",
            usable=f"text_column IS NOT NULL OR {' AND '.join(map(has_field, TRAINING_COLUMNS))}",
        ),
    )
