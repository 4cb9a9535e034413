"""Column expressions for parsing landing file content into lines and fields.

The load format is more permissive than Spark's CSV reader: the first line is the header even if it is blank, a lone
carriage return is data, and quotes are literal characters. It therefore needs custom parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

# Matches a field and its trailing comma: either quoted, with inner quotes doubled, or anything up to the comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A".*"\z'


def extract_header_line(content: Column | str) -> Column:
    """Return the first line without its LF or CRLF terminator."""
    line = substring_index(content, "\n", 1)
    return when(
        contains(content, lit("\n")), regexp_replace(line, r"\r\z", "")
    ).otherwise(line)


def data_lines(content: Column | str) -> Column:
    """Return the lines after the header, skipping empty and space-only lines. Null content yields an empty array."""
    text = replace(coalesce(content, lit("")), lit("\r\n"), lit("\n"))
    return F.filter(
        split(text, "\n"), lambda line, index: (index > 0) & (trim(line) != "")
    )


def split_on_commas(line: Column | str) -> Column:
    """Split a line on every comma, including commas inside quotes."""
    return split(line, ",")


def quoted_fields(line: Column | str) -> Column:
    """Split a line whose fields may be double-quoted and return the unquoted, unescaped values."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(contains(line, lit('"')), transform(fields, _unquote)).otherwise(
        split_on_commas(line)
    )


def get_field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a 0-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.rlike(_QUOTED_FIELD_PATTERN), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
