"""Column expressions for JSON objects whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    transform_keys,
    transform_values,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_LEXEME = _STRING_LITERAL + r'|[\[\]{},]|[^"\[\]{},]++'
_STRING_TAG = "s"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so it is evaluated only once."""
    return transform(array(value), func)[0]


def object_fields(text: Column) -> Column:
    """Parse top-level fields into a string map; null unless `text` is exactly one JSON object.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an array
    and followed by a sentinel derived from its hash. The sentinel is parsed as the second element
    only if the text is a single complete value. Duplicate keys are preserved in the map.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"end":'), sentinel, lit("}]"))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return _evaluate_once(
        parsed, lambda values: when(get(values, 1)["end"] == sentinel, get(values, 0))
    )


def get_field_value(fields: Column, name: Column | str) -> Column:
    """Return a field's string value, using the last one for duplicate keys as `from_json` does."""
    matches = map_filter(fields, lambda key, _: key == name)
    return try_element_at(map_values(matches), lit(-1))


def distinct_fields(text: Column) -> Column:
    """Parse a valid JSON object's top-level fields as strings, keeping the last value per key."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = array_distinct(map_keys(fields))
        deduped = map_from_arrays(
            keys, transform(keys, lambda k: get_field_value(fields, k))
        )
        return when(size(keys) == size(fields), fields).otherwise(deduped)

    return _evaluate_once(from_json(text, "map<string,string>"), deduplicate_keys)


def non_null_field_names(text: Column) -> Column:
    """Return the sorted names of a valid JSON object's non-null top-level fields."""
    non_null_fields = map_filter(
        distinct_fields(text), lambda _, value: value.isNotNull()
    )
    return sort_array(map_keys(non_null_fields))


def field_types(text: Column) -> Column:
    """Map each top-level field name of a JSON object to its JSON type.

    Parsing values as strings strips their quotes, so every string literal is prefixed with a tag
    first. The type can then be inferred from a value's first character.
    """
    tagged = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1"')

    def infer_json_type(_: Column, value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith(_STRING_TAG), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    types = transform_values(distinct_fields(tagged), infer_json_type)
    return transform_keys(
        types, lambda name, _: substr(name, lit(len(_STRING_TAG) + 1))
    )


def _split_members(lexemes: Column) -> Column:
    """Split the lexemes of a JSON object's body into member strings at top-level commas."""

    def make_state(depth: Column, position: Column, commas: Column) -> Column:
        return struct(
            depth.alias("depth"), position.alias("place"), commas.alias("commas")
        )

    def update_state(acc: Column, lexeme: Column) -> Column:
        depth = acc["depth"]
        position = acc["place"] + 1
        commas = acc["commas"]
        depth_delta = lexeme.isin("{", "[").cast("int") - lexeme.isin("}", "]").cast(
            "int"
        )
        updated_commas = when(
            (lexeme == ",") & (depth == 0), array_append(commas, position)
        )
        return make_state(
            depth + depth_delta, position, updated_commas.otherwise(commas)
        )

    def extract_member(comma: Column, next_comma: Column) -> Column:
        return array_join(F.slice(lexemes, comma + 1, next_comma - comma - 1), "")

    def split_at_commas(state: Column) -> Column:
        ends = array_append(state["commas"], state["place"] + 1)
        return zip_with(array_prepend(state["commas"], 0), ends, extract_member)

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    return aggregate(lexemes, initial_state, update_state, split_at_commas)


def _remove_member(body: Column, name: str) -> Column:
    """Remove all members called `name` from a JSON object's body, comparing unescaped keys."""

    def has_different_key(member: Column) -> Column:
        key_json = format_string("[%s]", regexp_extract(member, _STRING_LITERAL, 0))
        return get(from_json(key_json, "array<string>"), 0) != name

    members = _evaluate_once(regexp_extract_all(body, lit(_LEXEME), 0), _split_members)
    return array_join(F.filter(members, has_different_key), ",")


def with_number_field(
    text: Column, fields: Column, name: str, number: Column
) -> Column:
    """Set top-level field `name` to `number` in a valid JSON object and return it on one line.

    `fields` must be `object_fields(text)`. Any existing field with that name is removed before the
    new one is appended. Other values are not parsed or re-serialized, so they are kept verbatim.
    """
    # In valid JSON, an unescaped line break can only be whitespace between tokens.
    single_line = btrim(regexp_replace(text, r"[\r\n]", " "), lit(" \t"))
    body = regexp_extract(single_line, r"(?s)\A\{(.*)\}", 1)
    other_members = when(map_contains_key(fields, name), _remove_member(body, name))
    suffix = concat(lit(f',"{name}":'), number.cast("string"), lit("}"))
    updated_json = concat(lit("{"), other_members.otherwise(body), suffix)
    return regexp_replace(updated_json, r"\A\{\s*,", "{")
