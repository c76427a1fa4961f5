"""Strict JSON handling on top of Spark's permissive parser."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateloom.functions.expressions import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Characters that JSON allows inside strings but that some line readers treat as line terminators.
_UNICODE_LINE_BREAKS = ("\u0085", "\u2028", "\u2029")


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct. Return null unless it is exactly one JSON object matching ``fields_ddl``.

    ``from_json`` stops reading after the first value, so it would accept concatenated objects or trailing garbage.
    The text is therefore parsed as the middle element of an array that must start and end with a sentinel.
    The sentinel is the hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = _parse_envelope(
        text,
        F.concat(F.lit('{"_seal":'), sentinel, F.lit("}")),
        f"struct<{fields_ddl}, _seal: string>",
    )
    return evaluate_once(
        envelope,
        lambda doc: F.when(
            _has_valid_sentinels(doc, doc.items["_seal"], sentinel), F.get(doc.items, 1)
        ),
    )


def is_json(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value, using sentinels as in ``parse_json_object``. Never null."""
    sentinel = F.xxhash64(text).cast("string")
    is_valid = evaluate_once(
        _parse_envelope(text, sentinel, "string"),
        lambda doc: _has_valid_sentinels(doc, doc.items, sentinel),
    )
    return F.coalesce(is_valid, F.lit(False))


def to_single_line(text: Column) -> Column:
    """Remove or escape line breaks in valid JSON ``text``, preserving its value, including unknown fields."""
    line = F.regexp_replace(text, r"[\r\n]\s*", "")
    for character in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    has_line_break = reduce(
        or_, map(text.contains, ("\n", "\r", *_UNICODE_LINE_BREAKS))
    )
    return F.when(has_line_break, line).otherwise(text)


def to_json_string(text: Column) -> Column:
    """Encode ``text`` as a single-line JSON string. Text with only word characters and spaces skips the serializer."""
    escaped = to_single_line(F.btrim(F.to_json(F.array(text)), F.lit("[]")))
    return F.when(
        text.rlike(r"\A[\w ]*\z"), F.concat(F.lit('"'), text, F.lit('"'))
    ).otherwise(escaped)


def json_schema_signature(text: Column, map_field: str) -> Column:
    """Return a signature that JSON values share only if their fields and types match, or null for duplicate keys.

    The keys of the top-level field ``map_field`` are data, such as currency names, so only its value schemas are used.
    """

    def type_signature(value: Column) -> Column:
        return F.regexp_replace(
            F.schema_of_variant(value), r"(`[^`]*`)|\(\d+,\d+\)", "$1"
        )

    def to_map(value: Column) -> Column:
        return F.try_variant_get(value, "$", "map<string, variant>")

    def field_signature(field: Column) -> Column:
        value_signatures = F.transform(
            F.map_values(F.when(field.key == map_field, to_map(field.value))),
            type_signature,
        )
        signature = F.coalesce(
            F.to_json(F.sort_array(F.array_distinct(value_signatures))),
            type_signature(field.value),
        )
        return F.array(field.key, signature)

    def document_signature(document: Column) -> Column:
        return F.coalesce(
            F.to_json(F.transform(F.map_entries(to_map(document)), field_signature)),
            type_signature(document),
        )

    return evaluate_once(F.try_parse_json(text), document_signature)


def text_value(value: Column) -> Column:
    """Extract the string from a variant, returning null if it holds any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_envelope(text: Column, sentinel_json: Column, item_type: str) -> Column:
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    return F.from_json(
        envelope, f"items array<{item_type}>, fault string", _STRICT_JSON_OPTIONS
    )


def _has_valid_sentinels(doc: Column, values: Column, sentinel: Column) -> Column:
    return (
        doc.fault.isNull()
        & (F.size(values) == 3)
        & (F.get(values, 0) == sentinel)
        & (F.get(values, 2) == sentinel)
    )
