"""Strict JSON object parsing for corpus lines and trainer state files.

These Arrow UDFs use Python's JSON decoder because Spark's built-in functions accept malformed
input: they ignore trailing text and coerce the number 1 to the string "1". Spark's variant parser
also rejects valid objects with duplicate keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lmfeed.session import ship_package

_BIGINT_LIMIT = (1 << 63) - 1
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
# Matches a string literal, a run of text without quotes or brackets, or any single character.
_JSON_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[^"\[\]{}]+|.', re.DOTALL)
# The parsers in this module never inspect values nested deeper than this.
_MAX_PARSE_DEPTH = 8


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_large_int(digits: str) -> int:
    """Parse at most 400 digits, enough to overflow a double but within Python's digit limit."""
    return int(digits[:400])


# Corpus lines must be standard JSON. Trainer states may also contain unquoted NaN and Infinity.
_LINE_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)
_STATE_DECODER = json.JSONDecoder(parse_int=_parse_large_int)


def _parse_object(raw: bytes | None, decoder: json.JSONDecoder) -> dict | None:
    """Parse ``raw`` into a dict, or return None if it is not exactly one JSON object."""
    try:
        text = (raw or b"").decode()
        try:
            value = decoder.decode(text)
        except RecursionError:
            value = decoder.decode(_prune_deep_nesting(text, decoder))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _prune_deep_nesting(text: str, decoder: json.JSONDecoder) -> str:
    """Validate each array or object deeper than ``_MAX_PARSE_DEPTH`` and replace it with ``[]``."""
    stack: list[list[str]] = [[]]
    for token in _JSON_TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > _MAX_PARSE_DEPTH:
                decoder.decode(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    if len(stack) > 1:
        raise ValueError("an array or object is not closed")
    return "".join(stack[0])


def _apply_parser(
    spark: SparkSession, parse: Callable, result_type: str, text: Column | str
) -> Column:
    """Apply ``parse`` to the UTF-8 bytes of each value in ``text`` using an Arrow UDF."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def read_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse(raw.as_py()) for raw in texts.cast(pa.large_binary())], arrow_type
        )

    return read_json(text)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes allow them, but UTF-8 does not."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def object_members(spark: SparkSession, line: Column | str) -> Column:
    """Return a JSON line's top-level members in order, as ``array<struct<name, is_string>>``.

    The result is null unless the line is exactly one JSON object.
    """
    return _apply_parser(
        spark, _read_members, "array<struct<name: string, is_string: boolean>>", line
    )


def _read_members(raw: bytes | None) -> list | None:
    members = _parse_object(raw, _LINE_DECODER)
    if members is None:
        return None
    return [
        (_replace_lone_surrogates(name), isinstance(value, str))
        for name, value in members.items()
    ]


def text_member(
    spark: SparkSession, line: Column | str, names: Sequence[str]
) -> Column:
    """Extract the first of ``names`` present in a JSON line, as ``struct<accepted, choice, text>``.

    ``accepted`` is true if the line is exactly one JSON object in which each of ``names`` is a
    string, null or absent. ``choice`` is the matched key's index in ``names``, or null if there is
    no match.
    """
    parse = partial(_read_text_member, tuple(names))
    return _apply_parser(
        spark, parse, "accepted boolean, choice int, text string", line
    )


def _read_text_member(names: Sequence[str], raw: bytes | None) -> tuple:
    members = _parse_object(raw, _LINE_DECODER)
    if members is None or not all(
        isinstance(members.get(name), str | None) for name in names
    ):
        return False, None, None
    for index, name in enumerate(names):
        if name in members:
            return (
                True,
                index,
                members[name] and _replace_lone_surrogates(members[name]),
            )
    return True, None, None


def trainer_state(
    spark: SparkSession, text: Column | str, last: int | None = None
) -> Column:
    """Parse a trainer state file into ``struct<readable, global_step, history_size, losses>``.

    ``readable`` is true if the text is exactly one JSON object. ``global_step`` is null unless it
    is an integer, and ``history_size`` is null unless ``log_history`` is an array. ``losses``
    contains the entries with a numeric loss, newest first, limited to ``last`` entries if set.
    """
    entry_type = (
        "struct<step: bigint, loss: double, learning_rate: double, epoch: double>"
    )
    result_type = f"readable boolean, global_step bigint, history_size int, losses array<{entry_type}>"
    return _apply_parser(spark, partial(_read_state, last), result_type, text)


def _read_state(last: int | None, raw: bytes | None) -> tuple:
    state = _parse_object(raw, _STATE_DECODER)
    if state is None:
        return False, None, None, []
    step = state.get("global_step")
    history = state.get("log_history")
    # Clamp to the bigint range so that a step too large for 64 bits still ranks highest.
    step = max(-_BIGINT_LIMIT, min(step, _BIGINT_LIMIT)) if type(step) is int else None
    if not isinstance(history, list):
        return True, step, None, []
    losses = (
        (
            _as_bigint(entry.get("step")),
            _as_double(entry["loss"]),
            _as_double(entry.get("learning_rate")),
            _as_double(entry.get("epoch")),
        )
        for entry in reversed(history)
        if isinstance(entry, dict) and type(entry.get("loss")) in (int, float)
    )
    return True, step, len(history), list(islice(losses, last))


def _as_bigint(value: object) -> int | None:
    return value if type(value) is int and abs(value) <= _BIGINT_LIMIT else None


def _as_double(value: object) -> float | None:
    if type(value) is int:
        # Convert via str so that an oversized integer becomes infinity instead of raising.
        return float(str(value))
    return value if type(value) is float else None
