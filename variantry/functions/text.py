"""Unicode-aware string expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_LATIN_LETTERS = range(0xC0, 0x250)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and no-break spaces."""
    # The lookbehind ensures each whitespace run is tried only once, keeping matching linear on long strings.
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, even after digits and punctuation: 'app-2x oLÁ' becomes 'App-2X Olá'."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_CASED}]+[^{_CASED}]*|[^{_CASED}]+"), 0
    )
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def fold_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and replace accented Latin letters with their base letters."""
    base_letters = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in _LATIN_LETTERS
    }
    folded = F.translate(
        F.lower(text), "".join(base_letters), "".join(base_letters.values())
    )
    return F.regexp_replace(folded, r"\p{M}", "")


def lookup_label(code: Column | str, labels: dict[str, str]) -> Column:
    """Return the label for ``code``, or null if the code is unknown."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for entry in labels.items() for text in entry)), code
    )


def fill(template: str, *values: Column | str) -> Column:
    """Substitute ``values`` for the ``%s`` placeholders in ``template``, rendering nulls as 'n/a'."""
    null_placeholder = F.lit("n/a")
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return F.format_string(
        template,
        *(F.coalesce(column.cast("string"), null_placeholder) for column in columns),
    )
