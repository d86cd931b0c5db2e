"""Split CSV text into records and cells with regular expressions, inside the JVM.

Spark's CSV source applies one header to all files and reads past an unclosed quote. Each delivered file has
its own header and must be rejected when malformed, so its text is parsed here instead.

A cell that starts with a double quote may contain commas, line breaks and doubled quotes; anywhere else a
quote is a literal character. All quantifiers are possessive, so matching is linear and needs no stack.
Text without quotes, the common case, uses a plain split as a fast path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_OPENING_QUOTE = r'(?<![^,\n])"'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = f'{_OPENING_QUOTE}{_QUOTED_TEXT}"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|"|\r(?!\n))++'
_CELL_AND_COMMA = f"((?:{_QUOTED})?+[^,]*+),"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
_UP_TO_UNCLOSED_QUOTE = rf'\A(?:[^"]++|{_QUOTED}|(?<=[^,\n])")*+"'
_FIRST_RECORD = rf'\A(?:[^"\n]++|{_QUOTED}|(?<=[^,\n])")*+\n'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark from ``text``."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted cell."""
    return text.contains('"') & text.rlike(_UP_TO_UNCLOSED_QUOTE)


def extract_record_remainder(text: Column) -> Column:
    """Return the rest of the record, including its line terminator, for ``text`` that starts inside a quoted cell."""
    first_record = F.regexp_extract(F.concat(F.lit('"'), text), _FIRST_RECORD, 0)
    return F.when(first_record == "", text).otherwise(F.substr(first_record, F.lit(2)))


def split_records(text: Column) -> Column:
    """Split ``text`` into an array of record strings, skipping blank lines."""
    plain_lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    lines = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 0)
    ).otherwise(plain_lines)
    return F.filter(lines, lambda line: F.trim(line) != "")


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming them."""
    return F.when(
        record.contains('"'), F.transform(_split_raw_cells(record), _unquote)
    ).otherwise(F.split(record, ","))


def count_cells(record: Column) -> Column:
    """Count the cells in a record, at a fraction of the cost of splitting it."""
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_split_raw_cells(record))).otherwise(
        n_commas + 1
    )


def _split_raw_cells(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA))


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)
