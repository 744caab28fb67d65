import json

from smeltwork.llm.tool_calls import link_tool_calls
from tests.compare import rows
from tests.llm.corpora import with_clashing_columns

# All tool definitions and chat turns in this module are synthetic test data.
PLACE_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
}
TOOLS = {
    "clock": {"type": "object"},
    "weather": {
        "type": "object",
        "properties": {
            "places": {"type": "array", "items": PLACE_SCHEMA},
            "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
            "unit": {"enum": ["C", "F", 0]},
        },
        "required": ["places"],
        "additionalProperties": False,
    },
}


def call(call_id, name="clock", **fields):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields}, indent=1)}</tool_call>"


def results(*call_ids, content="ok"):
    return "".join(
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
        for call_id in call_ids
    )


def link_turns(spark, turns):
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return link_tool_calls(with_clashing_columns(turns_df), TOOLS)


def test_calls_are_ordered_linked_and_serialized_canonically(spark):
    arguments = {
        "unit": "C",
        "places": [{"zip": 1.5, "city": 'Köln "a"'}],
        "days": None,
    }
    text = (
        "Wait. "
        + call("c", after=["b", "a"])
        + call("b", "weather", arguments=arguments, after=["a"])
        + call("a")
    )
    response = results("b", content={"z": [1, None], "a": True}) + results("a", "c")
    linked_df = link_turns(
        spark,
        [
            (1, 1, " Assistant", text),
            (1, 2, "tool", response),
            (2, 2, "tool", results("b", content=0)),
        ],
    )
    call_row, result_row, orphan_row = sorted(linked_df.collect())
    calls = [
        {"id": "a", "name": "clock", "arguments": {}, "result": "ok"},
        {
            "id": "b",
            "name": "weather",
            "arguments": arguments,
            "after": ["a"],
            "result": {"z": [1, None], "a": True},
        },
        {
            "id": "c",
            "name": "clock",
            "arguments": {},
            "after": ["a", "b"],
            "result": "ok",
        },
    ]
    expected = {"role": "assistant", "content": "Wait.", "tool_calls": calls}
    assert call_row.message == json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert result_row.message == '{"answers":["a","b","c"],"content":"","role":"tool"}'
    assert (call_row.call_ids, call_row.valid, result_row.valid) == (
        ["a", "b", "c"],
        True,
        True,
    )
    assert orphan_row.problems == ["orphan_result"]
    assert (
        "ShuffledHashJoin" in linked_df._jdf.queryExecution().executedPlan().toString()
    )


def test_validates_nested_arguments_against_schema(spark):
    cases = [
        ({"places": [], "days": 7.0, "unit": 0}, []),
        ('{"places": []}', []),
        ({}, ["missing $.places"]),
        ([1], ["wrong_type $"]),
        ({"places": [{}, 2]}, ["missing $.places[].city", "wrong_type $.places[]"]),
        ({"places": [{"city": "Oslo"}, {"city": 1}]}, ["wrong_type $.places[].city"]),
        ({"places": None, "days": "3"}, ["wrong_type $.days", "wrong_type $.places"]),
        (
            {"places": [], "days": 8, "unit": "0"},
            ["not_allowed $.unit", "too_large $.days"],
        ),
        (
            {"places": [], "days": 0.5, "Days": 1},
            ["too_small $.days", "unexpected $.Days", "wrong_type $.days"],
        ),
    ]
    call_turns = [
        (n, 0, "assistant", call("a", "weather", arguments=args))
        for n, (args, _) in enumerate(cases)
    ]
    linked_df = link_turns(
        spark, call_turns + [(n, 1, "tool", results("a")) for n in range(len(cases))]
    ).filter("turn = 0")
    assert rows(linked_df, "conv_id", "problems") == [
        (n, problems) for n, (_, problems) in enumerate(cases)
    ]


def test_reports_call_linking_errors(spark):
    cases = [
        ("tool", results("early"), []),
        ("assistant", call("early"), ["early_result"]),
        (
            "assistant",
            call("p", after=["q"]) + call("q", after=["p"]) + call("free"),
            ["cyclic_dependency"],
        ),
        (
            "assistant",
            call("r", after=["nowhere", "s"]),
            ["later_dependency", "unknown_dependency"],
        ),
        ("assistant", call("s", "abacus", after=["free"]), ["unknown_tool"]),
        (
            "assistant",
            call("twice") + call("twice"),
            ["repeated_id", "several_results"],
        ),
        (
            "assistant",
            call("silent") + '<tool_call>{"id": ',
            ["malformed_call", "no_result"],
        ),
        (
            "tool",
            results("p", "q", "r", "s", "free", "twice", "twice") + "<tool_result>?",
            ["malformed_result"],
        ),
        ("user", call("quoted"), []),
    ]
    actual = sorted(
        link_turns(
            spark, [(1, n, role, text) for n, (role, text, _) in enumerate(cases)]
        ).collect()
    )
    assert [row.problems for row in actual] == [problems for _, _, problems in cases]
    assert actual[2].call_ids == ["free", "p", "q"]
    assert json.loads(actual[8].message)["content"] == call("quoted")


def test_preserves_distinct_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, 0, "user", None),
        (1, None, None, ""),
    ]
    null_id_turns = [
        (None, 0, "assistant", call("a", arguments={"note": long_text})),
        (None, 1, "tool", results("a")),
    ]
    linked_df = link_turns(spark, turns + null_id_turns).selectExpr(
        "conv_id", "turn", "problems", "length(message) > 1000000"
    )
    assert rows(linked_df) == [
        (None, 0, ["missing_field"], True),
        (None, 1, ["missing_field"], False),
        (1, None, ["missing_field"], False),
        (1, 0, [], False),
        (1, 0, [], True),
    ]
    assert link_turns(spark, []).collect() == []
