"""Strict JSON parsing and serialization."""

from __future__ import annotations

from chainloom.functions.sql import let

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_PATTERN = r"""r'"(?:[^"\\]++|\\.)*+"'"""
_ELEMENT_BEFORE_COMMA = r"""r'\G(\[?+(?:"(?:[^"\\]++|\\.)*+"|[^,"]++)),'"""


def parse_strict_json(text: str, data_type: str) -> str:
    """Parse `text` as `data_type`; null unless the entire input is exactly one JSON value.

    `from_json` ignores trailing content after the first value, so the input is wrapped in an object
    with a sentinel key, which the parser reaches next only after one complete value. The sentinel
    is a hash of the input, so the input can't contain it.
    """
    wrapped = """concat('{"value":', content, ',"', closing, '":null}')"""
    parsed = f"from_json({wrapped}, 'MAP<STRING, {data_type}>', {_STRICT_JSON_OPTIONS})"
    is_single_value = "map_keys(wrapper) = array('value', closing)"
    validated = let("wrapper", parsed, f"IF({is_single_value}, wrapper['value'], NULL)")
    return let("content", text, let("closing", "sha1(content)", validated))


def extract_json_objects(text: str) -> str:
    """Extract a JSON array's objects as strings, with null for other elements; null if invalid.

    Parsing an element as a string loses its original JSON type, so the array is parsed a second
    time with all string literals emptied to distinguish objects from strings.
    """
    element_shapes = f"""from_json(regexp_replace({text}, {_STRING_PATTERN}, '""'), 'ARRAY<STRING>')"""
    object_or_null = "(element, shape) -> IF(startswith(shape, '{'), element, NULL)"
    return f"zip_with({parse_strict_json(text, 'ARRAY<STRING>')}, {element_shapes}, {object_or_null})"


def to_json_array(array: str) -> str:
    """Serialize an array of strings or numbers as JSON like `[0, 1]`; `[]` if it is null."""
    return f"coalesce(regexp_replace(to_json({array}), {_ELEMENT_BEFORE_COMMA}, '$1, '), '[]')"
