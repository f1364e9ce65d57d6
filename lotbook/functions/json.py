"""Strict JSON parsing: numbers must be JSON numbers, and trailing content is rejected.

All input goes through the same parser. Arrays are split first and each item is parsed independently, so
an invalid item never affects how another is parsed.
"""

from lotbook.functions.parsing import NUMERIC_TYPES, cell_as, cell_exactly, text_literal

STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"""
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def parse_json_strict(text: str, kind: str) -> str:
    """Parse text as the SQL type `kind`; null unless it is exactly one JSON value that fully matches the type.

    Spark's parsers stop after the first value and ignore the rest. To detect trailing content, the text
    is wrapped in an array with a sentinel element, and the result must have exactly two elements.
    """
    schema = text_literal(f"parts ARRAY<{kind}>, fault STRING")
    parsed = f"""from_json(concat('{{"parts":[', {text}, ',null]}}'), {schema}, {STRICT_OPTIONS})"""
    return f"transform(array({parsed}), it -> IF(it.fault IS NULL AND size(it.parts) = 2, it.parts[0], NULL))[0]"


def json_items(text: str, key: str = "") -> str:
    """Extract each item of a JSON array, or of an object's array under `key`, as JSON text; null for other input.

    The parser strips the quotes from string items. These items are identified by parsing a second copy
    in which every string except the key is emptied.
    """

    def parse_items(source: str) -> str:
        if not key:
            return parse_json_strict(source, "ARRAY<STRING>")
        return f"{parse_json_strict(source, f'STRUCT<{key} ARRAY<STRING>>')}.{key}"

    masked_items = parse_items(
        f"""regexp_replace({text}, r'"({key})"|{JSON_STRING}', '"$1"')"""
    )
    as_json = f"IF(shape IN ('', '{key}'), to_json(CAST(item AS VARIANT)), coalesce(item, 'null'))"
    return f"zip_with({parse_items(text)}, {masked_items}, (item, shape) -> {as_json})"


def json_object(text: str) -> str:
    """Parse a JSON object into a map of variants; null for any other input."""
    return parse_json_strict(text, "MAP<STRING, VARIANT>")


def is_json_not_null(value: str) -> str:
    """Check that a variant is neither SQL NULL nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def json_as(value: str, kind: str) -> str:
    """Cast a variant to `kind`. Numbers must be JSON numbers, text and dates JSON strings; 1.0 is a valid integer."""
    actual_type = f"schema_of_variant({value})"
    conditions = dict.fromkeys(NUMERIC_TYPES, _is_number(value)) | {
        "variant": is_json_not_null(value),
        "boolean": f"{actual_type} = 'BOOLEAN'",
        "bigint": f"{_is_number(value)} AND try_cast({value} AS DOUBLE) % 1 = 0",
    }
    if kind in conditions:
        return f"CASE WHEN {conditions[kind]} THEN try_cast({value} AS {kind}) END"
    return f"CASE WHEN {actual_type} = 'STRING' THEN {cell_as(f'try_cast({value} AS STRING)', kind)} END"


def json_exactly(value: str, kind: str) -> str:
    """Like `json_as`, but also return null if a numeric cast would lose digits."""
    if kind not in NUMERIC_TYPES:
        return json_as(value, kind)
    is_compatible = (
        f"schema_of_variant({value}) = 'BIGINT'"
        if kind == "bigint"
        else _is_number(value)
    )
    return (
        f"CASE WHEN {is_compatible} THEN {cell_exactly(f'to_json({value})', kind)} END"
    )


def _is_number(value: str) -> str:
    return f"substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
