"""Validate and format tool-calling conversations using only built-in Spark functions.

Assistant turns may contain calls, and tool turns may contain results, as JSON wrapped in tags:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"page": 2}, "after": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": {"words": 120}}</tool_result>

`after` lists the calls that a call depends on. No step collects a whole conversation, so there is no length limit.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_sort,
    array_union,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    lit,
    lower,
    map_contains_key,
    map_from_entries,
    map_keys,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from smeltwork.llm.frames import settle

# Maps each tool name to the JSON Schema of its arguments.
ToolSchemas = Mapping[str, Mapping[str, Any]]

# Patterns matching the `schema_of_variant` output for each JSON Schema type.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))",
    "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
}
_MESSAGE_KEY = ["conv_id", "turn", "version"]


def _tag_pattern(tag: str) -> Column:
    return lit(rf"(?s)<{tag}>(.*?)(?:</{tag}>|\z)")


def _error_if(condition: Column, error: Column | str) -> Column:
    return when(condition, array(lit(error))).otherwise(array().cast("array<string>"))


def validate_json_schema(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """How a variant breaks a JSON Schema, as a list like `["missing $.city", "wrong_type $.days"]`.

    Knows `type`, `enum`, `minimum`, `maximum`, `items`, `properties`, `required` and a false `additionalProperties`, at
    any depth. An absent value breaks nothing.
    """
    variant_type = schema_of_variant(value)
    number = when(
        variant_type.rlike(_TYPE_PATTERNS["number"]), value.try_cast("double")
    )
    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    errors = []
    if types := schema.get("type"):
        patterns = [
            _TYPE_PATTERNS[name]
            for name in ([types] if isinstance(types, str) else types)
        ]
        errors.append(
            _error_if(~variant_type.rlike("|".join(patterns)), f"wrong_type {path}")
        )
    if "enum" in schema:
        allowed = [
            coalesce(to_json(lit(option).cast("variant")), lit("null"))
            for option in schema["enum"]
        ]
        errors.append(_error_if(~to_json(value).isin(allowed), f"not_allowed {path}"))
    if "minimum" in schema:
        errors.append(_error_if(number < schema["minimum"], f"too_small {path}"))
    if "maximum" in schema:
        errors.append(_error_if(number > schema["maximum"], f"too_large {path}"))
    errors += [
        _error_if(~map_contains_key(fields, key), f"missing {path}.{key}")
        for key in schema.get("required", ())
    ]
    errors += [
        validate_json_schema(fields[key], subschema, f"{path}.{key}")
        for key, subschema in properties.items()
    ]
    if schema.get("additionalProperties") is False:
        extra_keys = array_except(
            map_keys(fields), lit(list(properties)).cast("array<string>")
        )
        errors.append(
            transform(extra_keys, lambda key: concat(lit(f"unexpected {path}."), key))
        )
    if "items" in schema:
        items = value.try_cast("array<variant>")
        errors.append(
            flatten(
                transform(
                    items,
                    lambda item: validate_json_schema(
                        item, schema["items"], f"{path}[]"
                    ),
                )
            )
        )
    return array_distinct(
        flatten(array_compact(array(*errors).cast("array<array<string>>")))
    )


def _get_variant_field(value: Column, name: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{name}", data_type).alias(name)


def _parse_call(call: Column) -> Column:
    raw_args = _get_variant_field(call, "arguments", "variant")
    # Some producers wrap the arguments in a JSON string.
    decoded_args = when(
        schema_of_variant(raw_args) == "STRING", try_parse_json(raw_args.cast("string"))
    )
    arguments = coalesce(to_json(coalesce(decoded_args, raw_args)), lit("{}")).alias(
        "arguments"
    )
    string_fields = (
        _get_variant_field(call, name, "string") for name in ("id", "name")
    )
    return struct(
        *string_fields, arguments, _get_variant_field(call, "after", "array<string>")
    )


def _parse_result(result: Column) -> Column:
    return struct(
        _get_variant_field(result, "id", "string"),
        to_json(_get_variant_field(result, "content", "variant")).alias("content"),
    )


def _parse_messages(turns: DataFrame) -> DataFrame:
    """Parse turns into `prose`, `calls` and `results`. `version` distinguishes messages with the same turn number."""
    text = coalesce("text", lit(""))
    role = lower(trim("role"))
    pattern = when(role == "assistant", _tag_pattern("tool_call")).when(
        role == "tool", _tag_pattern("tool_result")
    )
    payloads = transform(
        regexp_extract_all(text, pattern), lambda json: try_parse_json(json)
    )
    return turns.select(
        "conv_id",
        "turn",
        xxhash64(role.isNull(), role, text).alias("version"),
        role.alias("role"),
        coalesce(btrim(regexp_replace(text, pattern, lit("")), lit(" \n")), text).alias(
            "prose"
        ),
        when(role == "assistant", transform(payloads, _parse_call)).alias("calls"),
        when(role == "tool", transform(payloads, _parse_result)).alias("results"),
    )


def _call_join_key(call_id: Column) -> Column:
    """Build a call's join key. Using a struct lets turns with a null conversation id still match."""
    return struct("conv_id", call_id.alias("id")).alias("link")


def _topological_order(calls: Column) -> Column:
    """Sort one turn's call ids topologically, breaking ties by input order. Calls blocked by a cycle are omitted."""

    def append_ready_calls(sorted_ids: Column, _: Column) -> Column:
        pending = array_except(array_compact(calls["id"]), sorted_ids)
        ready = F.filter(
            calls,
            lambda call: ~coalesce(arrays_overlap(call["after"], pending), lit(False)),
        )
        return when(
            size(pending) > 0, array_union(sorted_ids, array_compact(ready["id"]))
        ).otherwise(sorted_ids)

    return aggregate(calls, array().cast("array<string>"), append_ready_calls)


def _sort_and_validate_calls(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return each message's content with its calls sorted (`own`), and the `problems` detectable without a join."""

    def add_sort_key(call: Column, position: Column) -> Column:
        step = nullif(array_position("order", call["id"]), lit(0))
        return struct(
            step.isNull().alias("cyclic"),
            step.alias("step"),
            position,
            call.alias("call"),
        )

    def validate_call(call: Column, arguments: Column) -> Column:
        schema_errors = [
            when(call["name"] == name, validate_json_schema(arguments, tools[name]))
            for name in tools
        ]
        malformed = when(
            call["id"].isNull() | call["name"].isNull(), array(lit("malformed_call"))
        )
        return coalesce(malformed, *schema_errors, array(lit("unknown_tool")))

    with_order = messages.withColumn("order", _topological_order(col("calls")))
    with_steps = with_order.withColumn(
        "steps", sort_array(transform("calls", add_sort_key))
    )
    arguments = transform("calls.arguments", lambda json: try_parse_json(json))
    errors = concat(
        coalesce(flatten(zip_with("calls", arguments, validate_call)), array()),
        _error_if(
            exists(
                "steps", lambda step: step["cyclic"] & step["call"]["id"].isNotNull()
            ),
            "cyclic_dependency",
        ),
        _error_if(
            col("conv_id").isNull() | col("turn").isNull() | col("role").isNull(),
            "missing_field",
        ),
    )
    content = struct("role", "prose", col("steps.call").alias("calls"))
    return with_steps.select(
        *_MESSAGE_KEY, content.alias("own"), errors.alias("problems")
    )


def _join_calls_to_results(messages: DataFrame) -> DataFrame:
    """Return each call's `result`, the call ids a message `answers`, and reference errors as `problems`.

    Only ids and results are shuffled for the joins; message text and arguments are not.
    """

    def explode_distinct(column: str, *fields: str) -> DataFrame:
        exploded = messages.select(
            *_MESSAGE_KEY, posexplode_outer(column).alias("written", "item")
        ).dropna(subset="written")
        deduped = exploded.select(
            *_MESSAGE_KEY, "written", *(f"item.{name}" for name in ("id", *fields))
        ).distinct()
        return settle(deduped).withColumn("link", _call_join_key(col("id")))

    def aggregate_by_call(df: DataFrame, *aggs: Column) -> DataFrame:
        return settle(df.filter("id IS NOT NULL").groupBy("link").agg(*aggs)).hint(
            "shuffle_hash"
        )

    calls = explode_distinct("calls", "after")
    results = explode_distinct("results", "content")
    call_stats = aggregate_by_call(
        calls, count("*").alias("n_calls"), F.min("turn").alias("issued_in")
    )
    result_stats = aggregate_by_call(
        results,
        count("*").alias("n_results"),
        F.min(struct("turn", "content")).alias("answer"),
    )
    call_errors = concat(
        _error_if(col("n_calls") > 1, "repeated_id"),
        _error_if(col("n_results").isNull(), "no_result"),
        _error_if(col("n_results") > 1, "several_results"),
        _error_if(col("answer.turn") <= col("turn"), "early_result"),
    )
    calls_with_results = (
        calls.join(call_stats, "link")
        .join(result_stats, "link", "left")
        .select(
            *_MESSAGE_KEY,
            struct("id", "answer.content").alias("result"),
            call_errors.alias("problems"),
        )
    )

    # Results and dependencies both reference calls, so a single join resolves both.
    dependencies = calls.select(
        *_MESSAGE_KEY, explode("after").alias("id"), lit(False).alias("is_result")
    )
    references = results.select(
        *_MESSAGE_KEY, "id", lit(True).alias("is_result")
    ).union(dependencies)
    is_unmatched = col("n_calls").isNull()
    is_result = col("is_result")
    reference_error = (
        when(is_result & col("id").isNull(), "malformed_result")
        .when(
            is_unmatched,
            when(is_result, "orphan_result").otherwise("unknown_dependency"),
        )
        .when(~is_result & (col("issued_in") > col("turn")), "later_dependency")
    )
    checked_references = (
        references.withColumn("link", _call_join_key(col("id")))
        .join(call_stats, "link", "left")
        .select(
            *_MESSAGE_KEY,
            when(is_result, col("id")).alias("answers"),
            array(reference_error).alias("problems"),
        )
    )
    return calls_with_results.unionByName(checked_references, allowMissingColumns=True)


def _to_canonical_json(
    role: Column, content: Column, calls: Column, results: Column, answered_ids: Column
) -> Column:
    """Serialize a message as compact JSON, with null fields omitted and keys sorted at every depth."""

    def format_call(call: Column) -> Column:
        return struct(
            when(
                size(call["after"]) > 0, array_sort(array_distinct(call["after"]))
            ).alias("after"),
            try_parse_json(call["arguments"]).alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
            try_parse_json(try_element_at(results, call["id"])).alias("result"),
        )

    message = struct(
        when(size(answered_ids) > 0, answered_ids).alias("answers"),
        content.alias("content"),
        role.alias("role"),
        when(size(calls) > 0, transform(calls, format_call)).alias("tool_calls"),
    )
    return to_json(message, {"ignoreNullFields": "true"})


def link_tool_calls(turns: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Join the calls in chat turns (`conv_id`, `turn`, `role`, `text`) to their results, validate them and emit JSON.

    Returns one row per message with `conv_id`, `turn`, `role`, `call_ids` in topological order, distinct `problems`,
    a `valid` flag, and the `message` as canonical JSON with each result embedded in its call. Calls in different
    messages are ordered by turn, so a call may only depend on calls from the same or an earlier turn.

    `problems` holds the errors from `validate_json_schema`, plus `malformed_call`, `unknown_tool`, `repeated_id`,
    `cyclic_dependency`, `unknown_dependency`, `later_dependency`, `no_result`, `several_results` (the earliest is used,
    with ties broken by smallest content), `early_result`, `malformed_result`, `orphan_result` and `missing_field`
    (a null conversation id, turn or role).

    Duplicate rows are removed, but no other message is dropped, even if it shares a turn number. Null text is treated
    as empty, roles are trimmed and lowercased, and other columns are ignored. Empty input produces empty output.
    """
    messages = _parse_messages(turns)
    parts = _sort_and_validate_calls(messages, tools).unionByName(
        _join_calls_to_results(messages), allowMissingColumns=True
    )
    aggregated = parts.groupBy(_MESSAGE_KEY).agg(
        any_value("own", ignoreNulls=True).alias("own"),
        map_from_entries(collect_set("result")).alias("results"),
        sort_array(collect_set("answers")).alias("answers"),
        sort_array(
            array_distinct(array_compact(flatten(collect_set("problems"))))
        ).alias("problems"),
    )
    return aggregated.select(
        "conv_id",
        "turn",
        "own.role",
        coalesce("own.calls.id", array()).alias("call_ids"),
        "problems",
        (size("problems") == 0).alias("valid"),
        _to_canonical_json(
            *map(col, ("own.role", "own.prose", "own.calls", "results", "answers"))
        ).alias("message"),
    )
