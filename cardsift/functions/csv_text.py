"""Column expressions for parsing lines, headers and numeric fields in transaction CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.schemas import SOURCE_CELLS, SOURCE_HEADER

# Quotes are escaped by doubling, and a quoted field never spans lines.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# Spark's CSV parser fails the job on lines with over 20,480 fields, even though only 31 are read.
# Lines long enough to risk that are truncated after field 31; quoted commas are not delimiters.
_MAX_FIELDS = 20_000
_SOURCE_FIELDS_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+" *+|[^,]*+),){1,31}+'

_BYTE_ORDER_MARK = "\N{BOM}"
# Matches from a line's first non-space character to its end, so blank lines never match.
LINE_PATTERN = r"[^ \r\n][^\r\n]*"
# Matches every well-formed header, but never a line with a numeric field.
HEADER_LINE_PATTERN = (
    "(?i:" + ",".join(f'[ "]*{name}[ "]*' for name in SOURCE_HEADER) + ")"
)
# Matches 31 unquoted numbers too short to be out of range; the last must be an integer.
_NUMERIC_LINE_PATTERN = r"\A(?:-?[0-9]{1,8}+(?:\.[0-9]*+)?+,){30}-?[0-9]{1,8}\z"
_DELIMITED_FIELD_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A *"(.*)" *\z'
# Spark's casts also accept tabs, hexadecimal digits and suffixes, as in "1d" or "0x1p3".
_NON_NUMERIC_CHAR_PATTERN = '[^0-9+.eE," -]'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_non_blank_lines(text: Column) -> Column:
    """Split text on LF, CR or CRLF, dropping lines that are empty or contain only spaces."""
    return F.regexp_extract_all(text, F.lit(LINE_PATTERN), 0)


def line_count(text: Column) -> Column:
    """Count the non-blank lines."""
    return F.regexp_count(text, F.lit(LINE_PATTERN))


def first_line(text: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    return F.regexp_substr(text, F.lit(LINE_PATTERN))


def split_raw_lines(text: Column) -> Column:
    """Split text into raw lines without terminators, keeping blank lines."""
    return F.split(text, r"\r\n|\r|\n")


def is_header(line: Column) -> Column:
    """Check whether a line consists of the 31 expected column names."""
    return line.rlike(rf"\A{HEADER_LINE_PATTERN}\z")


def header_count(text: Column) -> Column:
    """Count the lines that satisfy ``is_header``."""
    return F.regexp_count(text, F.lit(rf"(?<![^\r\n]){HEADER_LINE_PATTERN}(?![^\r\n])"))


def may_be_malformed(line: Column) -> Column:
    """Flag potentially malformed lines, so blank lines and most valid ones can skip parsing."""
    return (F.trim(line) != "") & ~line.rlike(_NUMERIC_LINE_PATTERN)


def count_fields(line: Column) -> Column:
    """Count the fields in a line. Quoted commas are not delimiters."""
    return F.regexp_count(F.concat(line, F.lit(",")), F.lit(_DELIMITED_FIELD_PATTERN))


def parse_source_fields(line: str) -> Column:
    """Parse a data line into a struct of 31 string fields. Missing fields are null.

    Non-numeric characters are replaced with ``?`` so that downstream casts reject the value.
    """
    truncated = F.regexp_extract(F.concat(line, F.lit(",")), _SOURCE_FIELDS_PATTERN, 0)
    bounded_line = F.when(F.octet_length(line) > _MAX_FIELDS, truncated).otherwise(
        F.col(line)
    )
    sanitized = F.regexp_replace(bounded_line, _NON_NUMERIC_CHAR_PATTERN, "?")
    return F.from_csv(sanitized, SOURCE_CELLS.simpleString(), _CSV_OPTIONS)


def parse_header_names(header: Column) -> Column:
    """Parse a header of any length into column names, unquoted and trimmed of spaces."""

    def parse_name(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.trim(
            F.when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field)
        )

    fields = F.regexp_extract_all(
        F.concat(header, F.lit(",")), F.lit(_DELIMITED_FIELD_PATTERN), 1
    )
    return F.transform(fields, parse_name)
