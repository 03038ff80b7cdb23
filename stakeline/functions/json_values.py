"""``from_json`` helpers for payloads that may be truncated, malformed or loosely typed.

By default, ``from_json`` accepts trailing text, wraps a single object in an array, and cannot
distinguish the string ``"5"`` from the number ``5``. These helpers handle those cases.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)

from stakeline.functions.evaluation import bind_once

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_STRING_TAG = "$"
# An unguessable sentinel, so that a payload cannot close its envelope and inject another.
_SECRET = [secrets.randbits(31) for _ in range(4)]
_SECRET_NAME = "_".join(map(str, _SECRET))


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one matching JSON value.

    ``schema`` must be a struct, or an array of strings or integers. The text is wrapped in an array
    whose second and final element must parse as a sentinel value of the same type.
    """
    is_struct = schema.startswith("struct<")
    if is_struct:
        schema = schema.replace("struct<", f"struct<`{_SECRET_NAME}`: boolean, ", 1)
    sentinel = f'{{"{_SECRET_NAME}":true}}' if is_struct else _SECRET
    wrapped = concat(lit(f'{{"{_SECRET_NAME}":['), text, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped,
        f"`{_SECRET_NAME}` array<{schema}>, rejected string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_value(envelope: Column) -> Column:
        value, trailer = (get(envelope[_SECRET_NAME], index) for index in (0, 1))
        if is_struct:
            value = value.dropFields(f"`{_SECRET_NAME}`")
            has_sentinel = trailer[_SECRET_NAME]
        else:
            has_sentinel = trailer == lit(_SECRET).cast(schema)
        return when(has_sentinel & envelope.rejected.isNull(), value)

    return bind_once(parsed, unwrap_value)


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string with a tag, so that types are preserved when read as text.

    Each value in the result is a *node*: it starts with the tag if it was a string, and is raw JSON
    otherwise. Unlike a variant, a node may come from an object with duplicate keys.
    """
    return regexp_replace(
        text, rf'"({STRING_CONTENT_PATTERN}"?)', rf'"\{_STRING_TAG}$1'
    )


def tagged_struct_schema(field_names: list[str], value_type: str = "string") -> str:
    """Build the struct schema for reading the given fields from a tagged JSON object."""
    return f"struct<{', '.join(f'`{_STRING_TAG}{name}`: {value_type}' for name in field_names)}>"


def member(parsed: Column, field_name: str) -> Column:
    """Return one field of a struct parsed with :func:`tagged_struct_schema`."""
    return parsed[_STRING_TAG + field_name]


def as_object(node: Column, field_names: list[str]) -> Column:
    """Return the given fields as a struct of nodes, or null if the node is not an object."""
    return when(is_object(node), from_json(node, tagged_struct_schema(field_names)))


def as_array(node: Column) -> Column:
    """Return the elements as an array of nodes, or null if the node is not an array."""
    return when(node.startswith("["), from_json(node, "array<string>"))


def as_string(node: Column) -> Column:
    """Return the untagged string value, or null if the node is not a string."""
    return when(node.startswith(_STRING_TAG), substr(node, lit(2)))


def is_object(node: Column) -> Column:
    """Check whether a node is a JSON object."""
    return node.startswith("{")


def is_blank(node: Column) -> Column:
    """Check whether a node is missing, null, or an empty string, array or object."""
    return node.isNull() | node.isin(_STRING_TAG, "[]", "{}")
