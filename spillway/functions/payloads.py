"""Parsing and serialization of click payloads and request batches.

A payload is a JSON-encoded click: ``{"link": ..., "time": <epoch ms>, "id": ...}``. A batch is a JSON array whose
elements come in three forms:

``text``
    A string containing the payload. Browsers post new clicks in this form.
``retry``
    An object with a ``payload`` field. The gateway returns failed messages in this form.
``other``
    Any other JSON value. Its JSON text is the payload.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    forall,
    from_json,
    lit,
    map_contains_key,
    replace,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from spillway.functions import strict_json
from spillway.functions.columns import bind, struct_fields
from spillway.functions.times import valid_millis

CLICK_SCHEMA = "struct<id: string, time: bigint, link: string>"

# Fast path: browsers send nearly every click in this canonical format, without escapes. Substring extraction takes
# half as long as JSON parsing. Characters are listed explicitly because Java matches such a class faster than ranges.
_URL_CHARS_PATTERN = "[{}]*".format(
    re.escape(string.ascii_letters + string.digits + "-._~:/?#@!$&'()*+,;=%")
)
_TIME_DIGITS = 13
_CANONICAL_CLICK_PATTERN = rf'\A\{{"link":"{_URL_CHARS_PATTERN}","time":(?!0)\d{{{_TIME_DIGITS}}},"id":"{_URL_CHARS_PATTERN}"\}}\z'

_KEEP_NULLS = {"ignoreNullFields": "false"}


def read_click(payload: Column) -> Column:
    """Parse a string or binary payload into `(message_id, time_ms, link)`, or null if it is not a JSON object."""

    def build_click(message_id: Column, time_ms: Column, link: Column) -> Column:
        return struct(
            message_id.alias("message_id"), time_ms.alias("time_ms"), link.alias("link")
        )

    def to_click(parsed: Column) -> Column:
        return when(
            parsed.isNotNull(),
            build_click(parsed["id"], valid_millis(parsed["time"]), parsed["link"]),
        )

    text = payload.cast("string")
    fast_path_click = build_click(
        message_id=substring_index(substring_index(text, '"', -2), '"', 1),
        time_ms=substring(substring_index(text, '"', -5), 2, _TIME_DIGITS).try_cast(
            "bigint"
        ),
        link=substring_index(substring_index(text, '"', 4), '"', -1),
    )
    parsed_click = bind(
        strict_json.parse(strict_json.decode_utf8(text), CLICK_SCHEMA), to_click
    )
    return when(text.rlike(_CANONICAL_CLICK_PATTERN), fast_path_click).otherwise(
        parsed_click
    )


def strip_query_and_fragment(link: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(link, "?", 1), "#", 1)


def batch_size(body: Column) -> Column:
    """Return the number of elements in a batch, or null if the body is not a JSON array."""
    return array_size(strict_json.parse(body, "array<string>"))


def read_batch(body: Column) -> Column:
    """Parse a batch into an array of `(pos, form, payload, click)`, or null if the body is not a JSON array."""

    def normalize_elements(elements: Column) -> Column:
        return zip_with(elements, _string_element_flags(body, elements), _normalize)

    def build_message(element: Column, pos: Column) -> Column:
        click = read_click(element["payload"]).alias("click")
        return struct(
            pos.alias("pos"), *struct_fields(element, ["form", "payload"]), click
        )

    return transform(
        bind(strict_json.parse(body, "array<string>"), normalize_elements),
        build_message,
    )


def _string_element_flags(body: Column, elements: Column) -> Column:
    """Return a flag for each element of a valid batch indicating whether it was posted as a JSON string.

    When parsed as a string, an object is indistinguishable from a string containing its JSON. VARIANT would tell
    them apart, but it normalizes numbers (1.0 becomes 1) and rejects the entire batch on a single duplicate key.
    """
    # Typical batches need no second parse: a brace followed by a backslash can only occur inside a string.
    has_bare_brace = replace(body, lit("{\\"), lit("")).contains("{")
    only_quoted_objects = ~has_bare_brace & forall(
        elements, lambda text: text.startswith("{")
    )
    # Otherwise, insert a space after every quote and reparse, so an element starts with a space iff it is a string.
    padded_elements = from_json(replace(body, lit('"'), lit('" ')), "array<string>")
    return when(only_quoted_objects, array_repeat(lit(True), size(elements))).otherwise(
        transform(padded_elements, lambda text: text.startswith(" "))
    )


def _normalize(text: Column, is_string: Column) -> Column:
    def build_element(form: str, payload: Column) -> Column:
        return struct(lit(form).alias("form"), payload.alias("payload"))

    def normalize_non_string(fields: Column) -> Column:
        retry = build_element("retry", fields["payload"])
        other = build_element("other", coalesce(text, lit("null")))
        return when(map_contains_key(fields, "payload"), retry).otherwise(other)

    field_map = when(text.startswith("{"), from_json(text, "map<string, string>"))
    return when(is_string, build_element("text", text)).otherwise(
        bind(field_map, normalize_non_string)
    )


def retry_element(event_key: Column, payload: Column) -> Column:
    """Serialize a batch element to JSON in the `retry` form."""
    return to_json(
        struct(event_key.alias("key"), payload.alias("payload")), _KEEP_NULLS
    )


def text_element(message_id: Column, time_ms: Column, link: Column) -> Column:
    """Serialize a batch element to JSON in the `text` form: the click payload as a quoted string."""
    click = struct(link.alias("link"), time_ms.alias("time"), message_id.alias("id"))
    return btrim(to_json(array(to_json(click, _KEEP_NULLS))), lit("[]"))
