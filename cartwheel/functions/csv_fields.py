"""CSV parsing for records with an unknown number of fields, which `from_csv` cannot split.

A field that starts with a quote must end at its closing quote, with `""` escaping a quote inside.
Other quotes and backslashes are literal characters. Outside quoted fields, a comma ends a field,
and a line feed or a carriage return ends a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "﻿"

# End-of-line states: outside or inside a quoted field, or malformed (text after a closing quote).
OUTSIDE, INSIDE, BROKEN = range(3)

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,\r]*+)'
_PRECEDING_FIELDS = rf"\A(?:{_FIELD}[,\r])*+"
_TERMINATED_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\r"
_COMMA_AND_FIELD = rf',((?:{_QUOTED_FIELD_PREFIX}")?[^,]*+)'


def line_end_state(line: Column, start_state: int) -> Column:
    """Return the parser state after a line that starts `OUTSIDE` or `INSIDE` a quoted field."""
    text = concat(lit('"'), line) if start_state == INSIDE else line
    return (
        when(~line.contains('"'), start_state)
        .when(text.rlike(rf"{_PRECEDING_FIELDS}{_FIELD}\z"), OUTSIDE)
        .when(text.rlike(rf"{_PRECEDING_FIELDS}{_QUOTED_FIELD_PREFIX}\z"), INSIDE)
        .otherwise(BROKEN)
        .cast("byte")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return true if a record that starts on this line continues on the next."""
    return line_end_state(line, OUTSIDE) == INSIDE


def split_records(text: Column) -> Column:
    """Split well-formed CSV into records on unquoted carriage returns, dropping blank records."""
    records = regexp_extract_all(concat(text, lit("\r")), lit(_TERMINATED_RECORD))
    return F.filter(records, lambda record: trim(record) != "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, without trimming whitespace."""
    return transform(split_raw_fields(record), unquote)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return when(record.contains('"'), _extract_quoted_fields(record)).otherwise(
        split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape `""`. Other fields are unchanged."""
    inner = regexp_replace(field, r'\A"|"\z', "")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    field_count = size(_extract_quoted_fields(record))
    return when(record.contains('"'), field_count).otherwise(
        count_character(record, ",") + 1
    )


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _extract_quoted_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_COMMA_AND_FIELD))
