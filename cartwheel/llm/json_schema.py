"""JSON Schema validation using Spark's variant functions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    variant_get,
    when,
)

# Maps each JSON type to a regex for the prefix of Spark's variant type name.
_TYPE_NAMES = {
    "array": "ARRAY",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "object": "OBJECT",
    "string": "STRING",
}
# The type that each bound applies to, and the comparison that must hold.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATIONS = ("$schema", "default", "description", "examples", "format", "title")


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value with no duplicate keys."""
    # Spark ignores content after the first value. No trailing content is valid in both wrappers.
    array_wrapped = try_parse_json(concat(lit("["), text, lit("]"))).cast(
        "array<variant>"
    )
    object_wrapped = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(
        size(array_wrapped) == 1, variant_get(object_wrapped, "$.value", "variant")
    )


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check whether a variant conforms to the schema. Unsupported keywords raise `ValueError`."""
    if isinstance(schema, bool):
        return lit(schema)
    checks = (coalesce(check, lit(True)) for check in _build_checks(value, schema))
    return reduce(operator.and_, checks, lit(True))


def _build_checks(value: Column, schema: Mapping) -> Iterator[Column]:
    """Yield one predicate per constraint, which is null where the constraint does not apply."""
    members = value.try_cast("map<string,variant>")
    items = value.try_cast("array<variant>")
    text = value.try_cast("string")
    property_names = list(schema.get("properties", ()))
    operands_by_type = {
        "number": value.try_cast("double"),
        "string": length(text),
        "array": size(items),
    }
    for keyword, constraint in schema.items():
        if keyword == "type":
            json_types = [constraint] if isinstance(constraint, str) else constraint
            yield _any(_has_type(value, json_type) for json_type in json_types)
        elif keyword == "enum":
            allowed = [
                to_json(parse_json(lit(json.dumps(choice)))) for choice in constraint
            ]
            yield to_json(value).isin(allowed)
        elif keyword == "anyOf":
            yield _any(matches_schema(value, subschema) for subschema in constraint)
        elif keyword == "pattern":
            yield when(_has_type(value, "string"), text.rlike(constraint))
        elif keyword == "required":
            yield from (map_contains_key(members, name) for name in constraint)
        elif keyword == "properties":
            yield from (
                members[name].isNull() | matches_schema(members[name], subschema)
                for name, subschema in constraint.items()
            )
        elif keyword == "additionalProperties":
            additional_values = map_values(
                map_filter(members, lambda name, _: ~name.isin(property_names))
            )
            yield _all_match_schema(additional_values, constraint)
        elif keyword == "items":
            yield _all_match_schema(items, constraint)
        elif keyword in _BOUNDS:
            json_type, compare = _BOUNDS[keyword]
            yield when(
                _has_type(value, json_type),
                compare(operands_by_type[json_type], constraint),
            )
        elif keyword not in _ANNOTATIONS:
            raise ValueError(f"The JSON Schema keyword {keyword} is not supported")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(f"^(?:{_TYPE_NAMES[json_type]})")


def _all_match_schema(values: Column, schema: Mapping | bool) -> Column:
    return forall(values, lambda value: matches_schema(value, schema))


def _any(conditions: Iterator[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
