"""Strict parsing of text cells: values that do not match the target type become null.

Spark's built-in casts are too lenient for manually entered data: they accept '2024' as a date and '1d' as a number.
"""

# Regex a text cell must match to be parsed as each type.
CELL_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i:true|false)",
}

# Numbers that each type can store losslessly. These follow JSON syntax, so a code such as 0700 does not match.
LOSSLESS_NUMBER_PATTERNS = {
    "bigint": r"-?(0|[1-9][0-9]*)",
    "double": (
        r"-?(?![0-9]{16,}\z)(?![0.]*+(\.?[0-9]){17}[0.]*[1-9])"  # Up to 15 digits for integers, otherwise 17.
        r"(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-2]?[0-9]{1,2})?"
    ),
    "decimal(38,0)": r"-?(0|[1-9][0-9]*)",
    "decimal(38,18)": r"-?(0|[1-9][0-9]*)(\.[0-9]{1,18})?",
}
NUMERIC_TYPES = tuple(LOSSLESS_NUMBER_PATTERNS)

# Auto-detected CSV separators and their names. Ties resolve to the earliest entry.
SEPARATORS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def quoted(name: str) -> str:
    """Quote and escape an arbitrary column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build an escaped SQL string literal that is also safe from Spark's ${variable} substitution."""
    return (
        "'"
        + "".join(f"\\u{ord(char):04x}" if char in "\\'$" else char for char in text)
        + "'"
    )


def cell_as(cell: str, kind: str) -> str:
    """Parse a text cell as the SQL type `kind`. Timestamps are interpreted as UTC."""
    if kind == "string":
        return cell
    text = f"concat({cell}, 'Z')" if kind == "timestamp" else cell
    return rf"CASE WHEN {cell} RLIKE r'\A{CELL_PATTERNS[kind]}\z' THEN try_cast({text} AS {kind}) END"


def cell_exactly(cell: str, kind: str) -> str:
    """Like `cell_as`, but also return null if a numeric cast would lose digits."""
    if kind not in LOSSLESS_NUMBER_PATTERNS:
        return cell_as(cell, kind)
    return rf"CASE WHEN {cell} RLIKE r'\A{LOSSLESS_NUMBER_PATTERNS[kind]}\z' THEN try_cast({cell} AS {kind}) END"


def strip_byte_order_mark(text: str) -> str:
    return rf"IF(startswith({text}, '﻿'), substr({text}, 2), {text})"


def detect_separator(header: str) -> str:
    """Return the entry of SEPARATORS that occurs most often outside quotes in a header line."""
    stripped = f"""regexp_replace({header}, '"[^"]*"', '')"""
    candidates = (
        f"struct(length(replace({stripped}, {text_literal(sep)})) AS rest, {i} AS place, {text_literal(sep)} AS sign)"
        for i, sep in enumerate(SEPARATORS)
    )
    return f"least({', '.join(candidates)}).sign"


def csv_cells(line: str, empty_value: str = "''") -> str:
    """Split a CSV record on the row's `separator` column, then unquote and unescape each cell.

    `empty_value` is the SQL expression substituted for empty, unquoted cells.
    """
    cell_regex = _regex_with_separator(f'~((?:"{QUOTED_CONTENT_PATTERN}"?)?+[^~]*+)')
    unescaped = rf"""replace(regexp_replace(cell, r'\A"({QUOTED_CONTENT_PATTERN})"?', '$1'), '""', '"')"""
    cell_or_default = f"IF(cell = '', {empty_value}, cell)"
    return f"""
        CASE WHEN contains({line}, '"')
             THEN transform(regexp_extract_all(concat(separator, {line}), {cell_regex}, 1),
                            cell -> IF(startswith(cell, '"'), {unescaped}, {cell_or_default}))
             ELSE transform(split({line}, {_regex_with_separator("~")}), cell -> {cell_or_default}) END"""


def csv_records(text: str) -> str:
    """Split CSV text into records using the row's `separator`. A record with unbalanced quotes ends at the newline."""
    cell_pattern = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")[^~\n]*+)'
    record_regex = _regex_with_separator(
        rf"({cell_pattern}(?:~{cell_pattern})*+\r?|[^\n]*+)(?:\n|\z)"
    )
    return f"regexp_extract_all({text}, {record_regex}, 1)"


def _regex_with_separator(pattern: str) -> str:
    """Build a regex by replacing the ~ placeholder with the row's `separator`."""
    return rf"replace(r'{pattern}', '~', concat('\\', separator))"
