"""CSV parsing expressions for files that Spark's reader cannot load because their headers differ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'({_OPEN_QUOTED}"|[^,]*+),'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_QUOTED}"|(?!")[^,]*+),)*+{_OPEN_QUOTED}\z'
_CONTINUES_QUOTED = r'\A(?:[^"]++|"")*+(?:\z|"\z|",)'


def split_non_empty_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, removing the byte-order mark and line endings."""
    return array_remove(split(regexp_replace(content, r"\A\uFEFF", ""), r"\r?\n"), "")


def strip_line_ending(line: Column | str) -> Column:
    """Remove one trailing line ending from a line or record."""
    return regexp_replace(line, r"(?:\r\n?|\n)\z", "")


def split_record(line: Column) -> Column:
    """Split a record into fields, keeping quotes. Malformed quoting falls back to a comma split."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def continues_quoted(line: Column) -> Column:
    """Return whether the line can continue a quoted field: any closing quote must end the field."""
    return ~line.contains('"') | line.rlike(_CONTINUES_QUOTED)
