"""Test tool call linking, ordering, validation and serialisation. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from cartwheel.llm.json_schema import matches_schema, parse_strict_json
from cartwheel.llm.tool_calls import format_conversations, link_messages
from cartwheel.sources.tables import small_table
from tests.llm.corpus import apply_to_texts, with_conflicting_columns
from tests.support import collect_rows, rows

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "call_id string, tool string, depends_on array<string>"
)
TOOL_SCHEMAS = {"find": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_message(conv_id, turn, text, role="user"):
    return (conv_id, turn, role, text, None, None, None)


def make_tool_call(
    conv_id, turn, call_id, depends_on=None, arguments="{}", tool="find"
):
    return (conv_id, turn, "tool_call", arguments, call_id, tool, depends_on)


def result(conv_id, turn, call_id, text="ok"):
    return (conv_id, turn, "tool", text, call_id, None, None)


def create_messages_df(spark, records):
    return with_conflicting_columns(small_table(spark, records, MESSAGE_SCHEMA))


def test_conversation_is_ordered_and_serialised_as_canonical_json(spark):
    records = [
        make_message(1, 0, 'Say "é"\n'),
        make_tool_call(1, 1, "b", ["a"], ' {"z": [{"y": null, "x": 1.50}],\n "n": 2} '),
        make_tool_call(1, 2, "a"),
        make_message(1, 3, "Done.", "assistant"),
        result(1, 4, "b", "B"),
        result(1, -5, "a", "A"),
    ]
    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "tool_call", "call_id": "a", "name": "find", "arguments": {}},
        {"role": "tool", "call_id": "a", "name": "find", "content": "A"},
        {
            "role": "tool_call",
            "call_id": "b",
            "name": "find",
            "arguments": json.loads(records[1][3]),
        },
        {"role": "tool", "call_id": "b", "name": "find", "content": "B"},
        {"role": "assistant", "content": "Done."},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    result_df = format_conversations(create_messages_df(spark, records), TOOL_SCHEMAS)
    assert rows(result_df) == [(1, 0, 6, 2, [], canonical_json)]
    assert not re.search(
        "Python|InArrow|Pandas",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_calls_are_ordered_after_results_of_their_dependencies(spark):
    rng = random.Random(0)
    records = []
    dependencies = {}
    for conv_id in range(30):
        for n in range(6):
            dependencies[conv_id, str(n)] = [
                str(upstream) for upstream in range(n) if rng.random() < 0.4
            ]
            records += [
                make_tool_call(
                    conv_id, rng.randrange(4), str(n), dependencies[conv_id, str(n)]
                )
            ]
            records += [result(conv_id, rng.randrange(9), str(n))]
    conversations = format_conversations(
        create_messages_df(spark, records), TOOL_SCHEMAS
    ).collect()
    assert len(conversations) == 30
    for conversation in conversations:
        call_ids = [message["call_id"] for message in json.loads(conversation.json)]
        assert (
            call_ids[::2] == call_ids[1::2]
            and len(call_ids) == 12
            and not conversation.problems
        )
        assert all(
            set(dependencies[conversation.conv_id, n])
            <= set(call_ids[: call_ids.index(n)])
            for n in call_ids
        )


def test_validation_errors_are_reported_without_dropping_messages(spark):
    def with_results(conv_id, *calls):
        return [
            *calls,
            *[
                result(conv_id, 9, call_id)
                for call_id in {record[4] for record in calls}
            ],
        ]

    cases = [
        ([make_tool_call(0, 0, "a"), make_tool_call(0, 1, None)], ["missing_result"]),
        ([result(1, 0, "a"), result(1, 1, None)], ["orphan_result"]),
        (
            with_results(2, make_tool_call(2, 0, "a"), make_tool_call(2, 0, "a")),
            ["repeated_call"],
        ),
        (
            [*with_results(3, make_tool_call(3, 0, "a")), result(3, 1, "a")],
            ["repeated_result"],
        ),
        (
            with_results(4, make_tool_call(4, 0, "a", ["gone", None])),
            ["unknown_dependency"],
        ),
        (with_results(5, make_tool_call(5, 0, "a", ["a"])), ["dependency_cycle"]),
        (
            with_results(
                6, *[make_tool_call(6, 0, a, [b]) for a, b in ("ab", "bc", "ca", "da")]
            ),
            ["dependency_cycle"],
        ),
        (
            with_results(
                7,
                make_tool_call(7, 0, "a", tool="other"),
                make_tool_call(7, 0, "b", tool=None),
            ),
            ["unknown_tool"],
        ),
        (
            with_results(
                8,
                make_tool_call(8, 0, "a", None, "{"),
                make_tool_call(8, 0, "b", None, None),
            ),
            ["malformed_arguments"],
        ),
        (
            with_results(9, make_tool_call(9, 0, "a", None, '{"n": "1"}')),
            ["invalid_arguments"],
        ),
    ]
    messages_df = create_messages_df(
        spark, [record for records, _ in cases for record in records]
    )
    actual = rows(
        format_conversations(messages_df, TOOL_SCHEMAS),
        "conv_id",
        "n_messages",
        "problems",
    )
    assert actual == [
        (conv_id, len(records), problems)
        for conv_id, (records, problems) in enumerate(cases)
    ]


def test_oversized_conversation_is_split_into_ordered_parts(spark):
    records = [make_message(None, turn, str(turn)) for turn in range(25)] + [
        make_message(None, None, None, None)
    ]
    records += [make_message(2, 0, "again")] * 12 + [
        make_message(3, 0, "x" * 2_000_000)
    ]
    actual = rows(
        format_conversations(
            create_messages_df(spark, records), {}, messages_per_part=10
        )
    )
    expected_sizes = [
        (None, 0, 10),
        (None, 1, 10),
        (None, 2, 6),
        (2, 0, 10),
        (2, 1, 2),
        (3, 0, 1),
    ]
    assert [row[:3] for row in actual] == expected_sizes
    contents = [message["content"] for row in actual for message in json.loads(row[-1])]
    assert contents == [record[3] or "" for record in records]


def test_handles_long_dependency_chain_and_empty_input(spark):
    chain = [make_tool_call(1, n, f"c{n}", [f"c{n - 1}"] * bool(n)) for n in range(300)]
    linked_df = link_messages(create_messages_df(spark, chain), TOOL_SCHEMAS).orderBy(
        "order"
    )
    assert collect_rows(linked_df, "order.call_id") == [(f"c{n}",) for n in range(300)]
    assert format_conversations(create_messages_df(spark, []), TOOL_SCHEMAS).isEmpty()


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        (
            {"type": "integer", "minimum": 1},
            ["1", "2.0", "1e3"],
            ["0", "1.5", '"1"', "true", "null"],
        ),
        (
            {"type": ["string", "null"], "maxLength": 1},
            ['"🍐"', "null"],
            ['"ab"', "1", "[]"],
        ),
        ({"enum": ["a", {"x": 1, "y": 2}]}, ['"a"', '{"y":2,"x":1}'], ['"b"', "{}"]),
        (
            {"anyOf": [{"type": "boolean"}, {"type": "string", "pattern": "^a"}]},
            ["true", '"ab"'],
            ['"b"'],
        ),
        (
            {"items": {"required": ["a.b"]}, "minItems": 1},
            ['[{"a.b":null}]', "7"],
            ["[]", "[{}]"],
        ),
        (
            {"properties": {"a": {"type": "number"}}, "additionalProperties": False},
            ["{}", '{"a":0.5}'],
            ['{"a":null}', '{"A":1}'],
        ),
    ],
)
def test_schema_keywords(spark, schema, good, bad):
    actual = apply_to_texts(
        spark,
        lambda col_name: matches_schema(parse_strict_json(col(col_name)), schema),
        good + bad,
    )
    assert actual == [True] * len(good) + [False] * len(bad)


def test_rejects_invalid_json_and_unsupported_schema_keywords(spark):
    texts = ["", "{} x", "{},{}", "{}] x", '{"a":1,"a":2}', "{'a':1}", None]
    assert apply_to_texts(
        spark, lambda col_name: parse_strict_json(col(col_name)).isNull(), texts
    ) == [True] * len(texts)
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(lit(None), {"oneOf": []})
