"""Parse the raw cells of experiment files: missing values, dates, counts and Brazilian currency amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from variantry.functions.text import WHITE_SPACE

MONEY_CELLS = ("commission", "cashback", "total_sales")
CELLS = ("date_text", "user_group", "partner", "buyers", *MONEY_CELLS)

# Missing-value markers written by spreadsheets and data tools. Matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_YEAR = "(?!0000)[0-9]{4}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YEAR_FIRST = (
    rf"\A{_YEAR}(?:-[0-9][0-9]-[0-9][0-9](?: {_TIME})?|/[0-9][0-9]/[0-9][0-9])\z"
)
_YEAR_LAST = rf"\A[0-9][0-9]/[0-9][0-9]/{_YEAR}\z"


def null_if_missing(cell: str) -> Column:
    """Return the value of the SQL expression ``cell``, or null if it is a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"CASE WHEN {cell} NOT IN ({markers}) THEN {cell} END")


def is_integer(cell: str) -> Column:
    """Check whether the cell is one to nine digits with an optional leading minus sign."""
    return F.col(cell).rlike(r"\A-?[0-9]{1,9}\z")


def is_whole_money(cell: Column | str) -> Column:
    """Check whether the cell is an unsigned amount in whole reais, like 'R$ 12.480'."""
    # Try the common single space first because the Unicode class is much slower to match.
    return F.regexp_like(cell, F.lit(rf"\AR\$(?: |{WHITE_SPACE}*+\.*+)[0-9][0-9.]*+\z"))


def parse_whole_money(cell: str) -> Column:
    """Parse the amount in a cell that passed :func:`is_whole_money`."""
    # The cast ignores ASCII whitespace, so only the rare non-ASCII cells need a regular expression.
    is_ascii = f"octet_length({cell}) = length({cell})"
    digits = f"IF({is_ascii}, replace(substr({cell}, 3), '.', ''), regexp_replace({cell}, '[^0-9]+', ''))"
    return F.expr(f"try_cast({digits} AS DOUBLE)")


def parse_money_lenient(cell: str) -> Column:
    """Parse an amount with optional cents, sign and currency prefix ('R$ -1.234,56'); null if invalid."""
    normalized = F.expr(f"replace(replace({cell}, '.', ''), ',', '.')")
    amount_pattern = (
        rf"\A(?:R\$)?{WHITE_SPACE}*+([+-]?[0-9]++(?:\.[0-9]++)?){WHITE_SPACE}*+\z"
    )
    return F.regexp_extract(normalized, amount_pattern, 1).try_cast("double")


def parse_date(cell: str) -> Column:
    """Parse the cell with the first of these formats that yields a valid date, or return null:

    yyyy-MM-dd, yyyy/MM/dd, yyyy-MM-dd HH:mm:ss, MM/dd/yyyy, dd/MM/yyyy. No time zone is applied.
    """
    return F.expr(f"""
        CASE WHEN {cell} RLIKE r'{_YEAR_FIRST}' THEN try_cast(replace(left({cell}, 10), '/', '-') AS DATE)
             WHEN {cell} RLIKE r'{_YEAR_LAST}' THEN coalesce({_month_first_date_sql(cell)}, {_day_first_date_sql(cell)})
        END""")


def is_ambiguous_date(cell: str) -> Column:
    """Check whether month-first and day-first parsing yield two different valid dates."""
    return F.expr(
        f"({cell} RLIKE r'{_YEAR_LAST}' AND {_month_first_date_sql(cell)} != {_day_first_date_sql(cell)}) IS TRUE"
    )


def _month_first_date_sql(cell: str) -> str:
    return f"try_cast(concat_ws('-', substr({cell}, 7, 4), substr({cell}, 1, 2), substr({cell}, 4, 2)) AS DATE)"


def _day_first_date_sql(cell: str) -> str:
    return f"try_cast(concat_ws('-', substr({cell}, 7, 4), substr({cell}, 4, 2), substr({cell}, 1, 2)) AS DATE)"
