"""Detect list positions and back-references in lowercased, accent-folded English and Portuguese text.

An ordinal counts as a position only when it refers to a dataset: after an article, and before a dataset noun or the
end of the phrase. "the second one" and "abra a segunda" match; "give me a second" and "na segunda-feira" do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_POSITION = -1


def _build_number_lookup(words: str, start: int, step: int) -> dict[str, int]:
    return {
        word: start + step * i
        for i, spellings in enumerate(words.split())
        for word in spellings.split("/")
    }


_ENGLISH_ORDINALS = {
    **_build_number_lookup(
        "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth",
        1,
        1,
    ),
    **_build_number_lookup(
        "thirteenth fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth",
        13,
        1,
    ),
    **_build_number_lookup(
        "twentieth thirtieth fortieth fiftieth sixtieth seventieth eightieth ninetieth hundredth",
        20,
        10,
    ),
    "thousandth": 1000,
}
_ENGLISH_FACTORS = _build_number_lookup(
    "one two three four five six seven eight nine ten", 1, 1
)
_ENGLISH_CARDINALS = {
    **_build_number_lookup(
        "twenty thirty forty fifty sixty seventy eighty ninety hundred", 20, 10
    ),
    "thousand": 1000,
}
# Stems only; each takes the suffix 'o' or 'a'.
_PORTUGUESE_ORDINALS = {
    **_build_number_lookup(
        "primeir segund terceir quart quint sext setim oitav non decim undecim duodecim",
        1,
        1,
    ),
    **_build_number_lookup(
        "vigesim trigesim quadragesim quinquagesim sexagesim septuagesim/setuagesim",
        20,
        10,
    ),
    **_build_number_lookup("octogesim nonagesim", 80, 10),
    **_build_number_lookup(
        "centesim ducentesim trecentesim/tricentesim quadringentesim quingentesim",
        100,
        100,
    ),
    **_build_number_lookup(
        "sexcentesim/seiscentesim septingentesim octingentesim noningentesim/nongentesim milesim",
        600,
        100,
    ),
}
_NUMBER_WORD_VALUES = (
    _ENGLISH_ORDINALS
    | _ENGLISH_FACTORS
    | _ENGLISH_CARDINALS
    | {
        stem + suffix: value
        for stem, value in _PORTUGUESE_ORDINALS.items()
        for suffix in "oa"
    }
)

_DATASET = "(?:dataset|experiment|file|test|trial|entry|item|option|experimento|arquivo|teste|ensaio|planilha|opcao)"
_IN_LIST = "(?:listed|listad[oa]|(?:on|in|of|from) the list|[dn]a lista)"
_NOUN_LOOKAHEAD = rf"(?=\s*+(?:[^\w\s-]|\z)|\s++(?:one|{_DATASET}|{_IN_LIST}|please|now|again|por favor|agora|de novo)\b)"
_CARDINAL_PREFIX = rf"(?:{'|'.join(_ENGLISH_FACTORS)}) (?=hundred|thousand)|(?:{'|'.join(_ENGLISH_CARDINALS)})[ -](?:and )?"
_ENGLISH_ORDINAL_PATTERN = (
    rf"(?:{_CARDINAL_PREFIX}){{0,7}}(?:{'|'.join(_ENGLISH_ORDINALS)})"
)
_PORTUGUESE_ORDINAL_PATTERN = rf"(?:{'|'.join(_PORTUGUESE_ORDINALS)})[oa]"
_WORD_POSITION_PATTERN = rf"(?:(?:\A|\bthe ){_ENGLISH_ORDINAL_PATTERN}|(?:\A|\b[oa] ){_PORTUGUESE_ORDINAL_PATTERN}(?:[ -]{_PORTUGUESE_ORDINAL_PATTERN}){{0,3}}+){_NOUN_LOOKAHEAD}"
_DIGIT_POSITION_PATTERN = (
    rf"(?:\A|\b(?:the|o|a) )([0-9]++)(?:st|nd|rd|th|\.?[ºª°]){_NOUN_LOOKAHEAD}"
    rf"|(?<!serial )(?:\b(?:number|numero|{_DATASET})|#)[ _#]*+([0-9]++)\b(?![.-]\w)"
)
_LAST_POSITION_PATTERN = (
    rf"(?:(?:\A|\bthe )last|(?:\A|\b[oa] )ultim[oa]){_NOUN_LOOKAHEAD}"
)
_BACK_REFERENCE_PATTERN = (
    rf"\b(?:(?:previous|last|same|anterior|ultim[oa]|mesm[oa]|aquel[ea]|ess[ea]){_NOUN_LOOKAHEAD}"
    rf"|(?:that|this) (?:one|{_DATASET})\b|(?:redo|rerun|refaca|repita)\b"
    r"|(?:again|de novo|novamente|outra vez)\W*+\z)"
)


def extract_list_position(text: Column) -> Column:
    """Extract the 1-based list position from ``text``: ``LAST_POSITION`` for the last entry, or null if absent."""
    word_values = F.create_map(
        *(F.lit(part) for entry in _NUMBER_WORD_VALUES.items() for part in entry)
    )

    def add_number_word(acc: Column, word: Column) -> Column:
        value = F.zeroifnull(F.try_element_at(word_values, word))
        # 'hundred' and 'thousand' multiply the preceding value.
        scaled = acc - acc % value + F.greatest(acc % value, F.lit(1)) * value
        return F.when(word.rlike("hundred|thousand"), scaled).otherwise(acc + value)

    word_position = F.aggregate(
        F.split(F.regexp_substr(text, F.lit(_WORD_POSITION_PATTERN)), "[ -]"),
        F.lit(0),
        add_number_word,
    )
    digit_position = F.regexp_substr(
        F.regexp_substr(text, F.lit(_DIGIT_POSITION_PATTERN)), F.lit("[0-9]+")
    ).try_cast("long")
    return F.coalesce(
        word_position,
        digit_position,
        F.when(text.rlike(_LAST_POSITION_PATTERN), LAST_POSITION),
    )


def is_back_reference(text: Column) -> Column:
    """Return whether ``text`` refers to an earlier dataset. "The last one" counts unless the list is mentioned."""
    return text.rlike(_BACK_REFERENCE_PATTERN) & ~text.rlike(rf"\b{_IN_LIST}\b")
