"""Strict JSON parsing for string columns.

By default, ``from_json`` returns partial results for a truncated document and ignores trailing
content after a complete one. Both would let malformed payloads into the lake, so text is parsed
only if it is exactly one JSON value.

It also converts non-integer numbers through a double, and escapes emoji when it serializes an array
or object to a string. To preserve the original values, sentinels are inserted before parsing, and
each leaf is then restored with ``exact_leaf``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = " \t\r\n"
# Sentinels are generated randomly per process so they do not collide with payload content.
_NUMBER_MARK = f"<{uuid4().hex}>"
_BACKSLASH_MARK = f"<{uuid4().hex}>"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"(?!-0)-?[0-9]++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_FRACTION = rf'\G((?:[^"0-9-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})'


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only JSON whitespace."""
    return text.isNull() | (F.btrim(text, F.lit(_WHITESPACE)) == "")


def is_single_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON value.

    The text is parsed once wrapped in an object and once wrapped in an array. Trailing content can
    close or continue one of the wrappers, but never both.
    """
    parsed_object = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        "damaged string",
        {**_STANDARD_JSON, "columnNameOfCorruptRecord": "damaged"},
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return array_length.eqNullSafe(1) & parsed_object["damaged"].isNull()


def parse_object_array(text: Column, schema: StructType) -> Column:
    """Parse a JSON array containing only objects; return null for any other input."""
    decoded = _decode(text, schema, opening="[")
    valid_arrays = F.filter(
        F.array(decoded), lambda records: F.forall(records, F.isnotnull)
    )
    return F.get(valid_arrays, 0)


def parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a single-element array; return null for any other input."""
    return _decode(text, schema, opening="{")


def decode_unchecked(text: Column, schema: StructType) -> Column:
    """Parse records from text already known to be a JSON object or an array of objects."""
    return F.from_json(_escape_non_integers(text), ArrayType(schema), _STANDARD_JSON)


def _decode(text: Column, schema: StructType, opening: str) -> Column:
    has_expected_opening = F.btrim(text, F.lit(_WHITESPACE)).startswith(opening)
    return F.when(
        has_expected_opening & is_single_value(text), decode_unchecked(text, schema)
    )


def exact_leaf(leaf: Column) -> Column:
    r"""Restore a parsed leaf's original strings and numbers, and unescape emoji.

    Every literal backslash from the payload is followed by a sentinel, so ``\uD83C`` can only be an
    escape that Spark added when serializing an array or object. Such a leaf is encoded as a JSON
    string, the double escaping of only those sequences is undone, and the string is decoded again.
    """
    encoded = F.replace(F.to_json(F.array(leaf)), F.lit(r"\\uD"), F.lit(r"\uD"))
    unescaped = F.when(
        leaf.contains(r"\uD"), F.get_json_object(encoded, "$[0]")
    ).otherwise(leaf)
    sentinel_pattern = f'"?{_NUMBER_MARK}([-+.0-9eE]++)"?|{_BACKSLASH_MARK}'
    needs_unescaping = leaf.contains("\\") | leaf.contains(_NUMBER_MARK)
    return F.when(
        needs_unescaping, F.regexp_replace(unescaped, sentinel_pattern, "$1")
    ).otherwise(leaf)


def _escape_non_integers(text: Column) -> Column:
    """Quote non-integer number literals, and tag them and literal backslashes with sentinels."""
    with_quoted_numbers = F.regexp_replace(
        text, _UP_TO_FRACTION, f'$1"{_NUMBER_MARK}$2"'
    )
    return F.regexp_replace(
        with_quoted_numbers, r"\\(?:\\|u005[cC])", f"$0{_BACKSLASH_MARK}"
    )
