"""Link tool calls to their results and serialize conversations as canonical JSON.

Uses only Spark SQL functions. The input has one row per message:

- Every message has `conv_id`, `turn`, `role` and `text`.
- A call has the role `tool_call`, a `call_id`, its `tool`, its JSON arguments in `text`, and a
  `depends_on` list with the ids of the calls whose results it needs.
- A result has the role `tool` and its call's `call_id`. It may have been logged at any turn.

No message is dropped. Validation errors are listed in each message's `problems` column:

- `missing_result`, `orphan_result`: no result or call matches its id. Null ids never match.
- `repeated_call`, `repeated_result`: multiple calls, or multiple results, share its id.
- `unknown_dependency`, `dependency_cycle`: a dependency is missing, or cannot be ordered first.
- `unknown_tool`, `malformed_arguments`, `invalid_arguments`: the tool has no schema, the text is
  not a single JSON value with unique keys, or the value fails schema validation.

Rows with a null `conv_id` form one conversation, null turns sort last, and null text is treated as
empty. Duplicate rows are kept. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from cartwheel.llm.json_schema import matches_schema, parse_strict_json
from cartwheel.llm.staging import staged
from cartwheel.operators.combine import broadcast_if_small, union_by_name
from cartwheel.operators.ranking import with_running_totals

CALL, RESULT = "tool_call", "tool"
MESSAGES_PER_PART = 256

_LAST_TURN = 2**63 - 1
# The join key `conv` wraps the conversation id in a struct, which makes joins on it null-safe.
_CALL_KEY = ["conv", "call_id"]


def format_conversations(
    messages: DataFrame,
    schemas: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Serialize each `conv_id` as an ordered `json` array of messages, with counts and `problems`.

    Conversations with more than `messages_per_part` messages are split across rows, numbered by
    `part` from 0, so that no single row or task has to hold a whole long conversation.
    """
    df = _normalize_messages(messages)
    exchanges = _build_exchanges(df)
    long_ids = (
        df.groupBy("conv")
        .count()
        .filter(col("count") > messages_per_part)
        .select("conv")
    )
    long_ids = broadcast_if_small(staged(long_ids, "long"))
    # Row numbering scans its input twice, so stage long conversations separately to link them once.
    long_df = staged(
        _join_exchanges(df.join(long_ids, "conv", "left_semi"), exchanges, schemas),
        "linked",
    )
    short_df = _join_exchanges(
        df.join(long_ids, "conv", "left_anti"), exchanges, schemas
    )
    numbered = with_running_totals(
        long_df, ["order", "json"], {"nth": lit(1)}, by=["conv"]
    )
    parts = union_by_name(
        short_df.withColumn("part", lit(0)),
        numbered.withColumn("part", floor((col("nth") - 1) / messages_per_part)),
    )
    sorted_json = sort_array(collect_list(struct("order", "json")))["json"]
    return parts.groupBy(col("conv.conv_id").alias("conv_id"), "part").agg(
        count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def link_messages(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return each message's `conv`, `role`, `problems` and `json`, with the sort key `order`.

    `schemas` maps each tool to the JSON Schema of its arguments. `order` sorts messages by turn,
    except that a call follows its dependencies and a result directly follows its call. Ties are
    broken by call id and then by `json`. The JSON has sorted keys at every level, no whitespace and
    no null fields. Arguments that are not valid JSON are kept as `content`.
    """
    df = _normalize_messages(messages)
    return _join_exchanges(df, _build_exchanges(df), schemas)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        struct("conv_id").alias("conv"),
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        coalesce("text", lit("")).alias("text"),
        *["role", "call_id", "tool", "depends_on"],
    )


def _join_exchanges(
    df: DataFrame, exchanges: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    is_call = col("role").eqNullSafe(CALL)
    is_result = col("role").eqNullSafe(RESULT)
    linked = union_by_name(
        df.filter(~is_call & ~is_result),
        df.filter(is_call | is_result).join(
            exchanges.hint("shuffle_hash"), _CALL_KEY, "left"
        ),
    ).withColumn("arguments", when(is_call, parse_strict_json(col("text"))))

    arguments = col("arguments")
    checks = [
        when(col("tool") == tool, matches_schema(arguments, s))
        for tool, s in schemas.items()
    ]
    problems = {
        "missing_result": is_call & col("results").isNull(),
        "orphan_result": is_result & col("calls").isNull(),
        "repeated_call": is_call & (col("calls") > 1),
        "repeated_result": is_result & (col("results") > 1),
        "unknown_dependency": is_call & col("lacks_dependency"),
        "dependency_cycle": is_call & col("precedes_dependency"),
        "unknown_tool": is_call
        & (col("tool").isNull() | ~col("tool").isin(list(schemas))),
        "malformed_arguments": is_call & arguments.isNull(),
        "invalid_arguments": arguments.isNotNull() & ~coalesce(*checks, lit(True)),
    }
    json_fields = {
        "arguments": arguments,
        "call_id": when(is_call | is_result, col("call_id")),
        "content": when(arguments.isNull(), col("text")),
        "name": when(is_call, col("tool")).otherwise(col("called_tool")),
        "role": col("role"),
    }
    sort_key = struct(
        coalesce("place", _position(col("turn"), lit(0))).alias("place"),
        json_fields["call_id"].alias("call_id"),
        is_result.alias("is_result"),
    )
    return linked.select(
        "conv",
        "role",
        sort_key.alias("order"),
        array_compact(array(*[when(x, name) for name, x in problems.items()])).alias(
            "problems"
        ),
        to_json(
            struct(*[value.alias(key) for key, value in json_fields.items()]),
            {"ignoreNullFields": "true"},
        ).alias("json"),
    )


def _build_exchanges(df: DataFrame) -> DataFrame:
    """Return one row per called id with its `calls`, `results`, `place` and dependency errors."""
    with_id = df.filter(col("call_id").isNotNull())
    calls, results = (with_id.filter(col("role") == role) for role in (CALL, RESULT))
    call_stats = calls.groupBy(_CALL_KEY).agg(
        count("*").alias("calls"),
        F.min(struct("turn", "tool"))["tool"].alias("called_tool"),
        _position(F.min("turn"), lit(0)).alias("place"),
    )
    result_counts = results.groupBy(_CALL_KEY).agg(count("*").alias("results"))
    exchanges = staged(
        call_stats.join(result_counts.hint("shuffle_hash"), _CALL_KEY, "left"),
        "exchanges",
    )
    deps = (
        calls.select(*_CALL_KEY, explode("depends_on").alias("needed"))
        .dropna()
        .distinct()
    )
    deps = staged(deps, "dependencies")

    positions = _topological_positions(exchanges.select(*_CALL_KEY, "place"), deps)
    dep_stats = (
        deps.join(
            positions.toDF("conv", "needed", "needed_place"), ["conv", "needed"], "left"
        )
        .groupBy(_CALL_KEY)
        .agg(
            bool_or(col("needed_place").isNull()).alias("lacks_dependency"),
            F.max("needed_place").alias("last_needed"),
        )
    )
    joined = (
        exchanges.drop("place")
        .join(positions, _CALL_KEY)
        .join(dep_stats, _CALL_KEY, "left")
    )
    out_of_order = col("last_needed") >= col("place")
    return staged(
        joined.withColumn("precedes_dependency", out_of_order).drop("last_needed"),
        "placed",
    )


def _topological_positions(positions: DataFrame, deps: DataFrame) -> DataFrame:
    """Move each out-of-order call to just after its last dependency, iterating until convergence.

    After the first pass, only updated calls propagate their positions, so an already ordered log
    takes one pass regardless of chain length. Each update tracks its path in `trail` and stops on
    revisiting a call, which leaves a call in each cycle ordered before one of its dependencies.
    """
    frontier = positions.withColumn("trail", array("call_id"))
    while True:
        next_position = _position(col("place.turn"), col("place.step") + 1).alias(
            "place"
        )
        candidates = (
            deps.join(
                frontier.withColumnRenamed("call_id", "needed"), ["conv", "needed"]
            )
            .filter(~array_contains("trail", col("call_id")))
            .groupBy(_CALL_KEY)
            .agg(F.max(struct(next_position, "trail")).alias("push"))
        )
        path = array_append("push.trail", col("call_id")).alias("trail")
        updates = candidates.join(positions, _CALL_KEY).filter(
            col("push.place") > col("place")
        )
        frontier = staged(updates.select(*_CALL_KEY, "push.place", path), "moved")
        if frontier.isEmpty():
            return positions
        merged = (
            union_by_name(positions, frontier)
            .groupBy(_CALL_KEY)
            .agg(F.max("place").alias("place"))
        )
        positions = staged(merged, "places")


def _position(turn: Column, step: Column) -> Column:
    return struct(turn.alias("turn"), step.alias("step"))
