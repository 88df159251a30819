"""Expressions that parse a CSV line into fields and typed values.

Each file has its own header, and malformed lines must be kept with a rejection reason. Spark's CSV
reader cannot do this across files, so lines are split with SQL expressions inside the JVM.
"""

from orbitherm.functions.sql import quoted

# Strings that are parsed as null.
NULL_VALUES = ("", "NaN")

# A field may start with a quoted section, which can contain commas and doubled quotes and may be
# unterminated.
_FIELD_PATTERN = quoted(r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)')
_QUOTED_PART_PATTERN = quoted(r'\A"((?:[^"]++|"")*+)"?')

_LITERAL_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": r"(?i)(true|false)",
}


def split_fields(line: str) -> str:
    """Split a line into fields and unquote them, without trimming whitespace."""
    unquoted = (
        f"""concat(replace(regexp_extract(field, {_QUOTED_PART_PATTERN}, 1), '""', '"'),"""
        f" regexp_replace(field, {_QUOTED_PART_PATTERN}, ''))"
    )
    fields = f"regexp_extract_all(concat(',', {line}), {_FIELD_PATTERN}, 1)"
    return (
        f"""if(contains({line}, '"'),"""
        f" transform({fields}, field -> {unquoted}), split({line}, ','))"
    )


def null_if_missing(field: str) -> str:
    """Replace an empty or `NaN` field with null."""
    return f"if({field} IN {NULL_VALUES}, NULL, {field})"


def matches_type_format(text: str, data_type: str) -> str:
    """Check that the text matches a SQL type's plain literal format, ignoring its value range."""
    pattern = quoted(rf"\A{_LITERAL_PATTERNS[data_type]}\z")
    return f"{text} RLIKE {pattern}"


def try_cast_strict(text: str, data_type: str) -> str:
    """Cast the text to a SQL type, returning null unless it is a plain literal of that type."""
    if data_type == "string":
        return text
    return f"if({matches_type_format(text, data_type)}, try_cast({text} AS {data_type}), NULL)"
