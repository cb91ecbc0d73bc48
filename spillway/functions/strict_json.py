"""Strict JSON parsing that accepts only complete, well-formed documents.

By default, `from_json` ignores trailing content after the first value, accepts single quotes, and can return
partial results for a truncated record, so corrupt records can appear valid. This module wraps the input in an
array followed by a sentinel, which is the second element only if the input is exactly one JSON value. The sentinel
and the array's field name are randomly generated, so input cannot close the wrapper and inject another.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    size,
    try_validate_utf8,
    when,
)

from spillway.functions.columns import bind

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

_SENTINEL = f"seal_{secrets.token_hex(8)}"


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse(text: Column, schema: str) -> Column:
    """Parse `text` as `struct<...>` or `array<string>`, returning null unless it is one valid JSON value of that type.

    Fields of a valid document are parsed independently. Missing fields and type mismatches yield null, except
    that a field declared as a string yields the value's JSON text. Fields not in the schema are ignored.
    """
    if schema == "array<string>":
        return get(
            _parse_with_sentinel(
                text,
                schema,
                f'["{_SENTINEL}"]',
                lambda sentinel: get(sentinel, 0) == _SENTINEL,
            ),
            0,
        )
    extended_schema = f"struct<{_SENTINEL}: boolean, {schema.removeprefix('struct<')}"
    document = get(
        _parse_with_sentinel(
            text,
            extended_schema,
            f'{{"{_SENTINEL}":true}}',
            lambda sentinel: sentinel[_SENTINEL],
        ),
        0,
    )
    return bind(document, lambda parsed: parsed.dropFields(_SENTINEL))


def is_valid(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value of any type. The result is never null."""
    return _parse_with_sentinel(
        text, "string", f'"{_SENTINEL}"', lambda sentinel: sentinel == _SENTINEL
    ).isNotNull()


def _parse_with_sentinel(
    text: Column,
    schema: str,
    sentinel_json: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Return the array `[document, sentinel]`, or null if `text` is not exactly one JSON document."""

    def unwrap_if_valid(wrapper: Column) -> Column:
        # Spark flags both syntax errors and type mismatches as corrupt. Reparse only the flagged records, leaving
        # the document's fields out of the schema so that only syntax errors can fail.
        is_well_formed = (
            wrapper["suspect"].isNull()
            | from_json(wrapper["suspect"], "closed boolean", _OPTIONS)["closed"]
        )
        pair = wrapper[_SENTINEL]
        return when(
            wrapper["closed"]
            & (size(pair) == 2)
            & is_sentinel(get(pair, 1))
            & is_well_formed,
            pair,
        )

    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{sentinel_json}],"closed":true}}')
    )
    return bind(
        from_json(
            wrapped_json,
            f"{_SENTINEL} array<{schema}>, closed boolean, suspect string",
            _OPTIONS,
        ),
        unwrap_if_valid,
    )
