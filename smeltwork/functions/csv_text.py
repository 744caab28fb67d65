"""Column expressions for CSV parsing and type inference."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from smeltwork.functions.dates import parse_iso_date
from smeltwork.functions.numbers import INTEGER_PATTERN, is_number

BYTE_ORDER_MARK = "\ufeff"
# Match a comma followed by either a quoted field (inner quotes doubled) or everything up to the next comma.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)"

# Bit flags for the column types that can be inferred, narrowest first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def strip_line_ending(line: Column) -> Column:
    """Remove the trailing carriage return, if any, left by splitting on line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def first_line(text: Column) -> Column:
    """Return a file's first line, without the byte-order mark or line ending."""
    return regexp_replace(
        substring_index(text, "\n", 1), rf"\A{BYTE_ORDER_MARK}|\r\z", ""
    )


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into non-empty records. Quoted fields may contain line feeds."""
    return regexp_extract_all(text, lit(r'(?:"[^"]*+"|[^"\n]++|")++'), 0)


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them, preserving empty fields and whitespace."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1), unquote
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def matches_header(fields: Column, column_names: Collection[str]) -> Column:
    """Check whether the fields are exactly `column_names`, in any order."""
    return sort_array(fields) == lit(sorted(column_names))


def compatible_type_mask(field: Column) -> Column:
    """Return the `TYPE_BITS` mask of types that can hold a non-empty field. Aggregate per column with `bit_and`."""
    integer_mask = (
        when(
            field.try_cast("int").isNotNull(),
            TYPE_BITS["int"] | TYPE_BITS["bigint"] | TYPE_BITS["double"],
        )
        .when(
            field.try_cast("bigint").isNotNull(),
            TYPE_BITS["bigint"] | TYPE_BITS["double"],
        )
        .otherwise(TYPE_BITS["double"])
    )
    number_mask = when(field.rlike(INTEGER_PATTERN), integer_mask).otherwise(
        TYPE_BITS["double"]
    )
    return (
        when(is_number(field), number_mask)
        .when(parse_iso_date(field).isNotNull(), TYPE_BITS["date"])
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a `TYPE_BITS` mask, or `string` if the mask is 0 or null."""
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
