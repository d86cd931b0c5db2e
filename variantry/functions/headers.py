"""Normalize CSV headers to canonical column names."""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from variantry.scaling.batches import iter_slices

REQUIRED_COLUMNS = (
    "date",
    "user_group",
    "partner",
    "buyers",
    "commission",
    "cashback",
    "total_sales",
)

# Portuguese header keys for the required columns; 'cashback' is the same in both languages.
SYNONYMS = {
    "data": "date",
    "grupos_de_usuarios": "user_group",
    "grupo_de_usuarios": "user_group",
    "grupos_de_usuario": "user_group",
    "grupo_de_usuario": "user_group",
    "parceiro": "partner",
    "compradores": "buyers",
    "comissao": "commission",
    "vendas_totais": "total_sales",
}


def header_key(header: str) -> str:
    """Normalize a header to ASCII snake_case: 'Região (UF)' becomes 'regiao_uf'."""
    ascii_text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", header)))
    return "_".join(re.findall("[a-z0-9]+", ascii_text.lower()))


def canonical_names(
    headers: Column | str, synonyms: Mapping[str, str] = SYNONYMS
) -> Column:
    """Map an array of headers to canonical names. Runs in Python, once per file, because Spark SQL has no NFKD."""

    def normalize_headers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            cached_header_key = cache(header_key)
            names = [
                [
                    synonyms.get(key, key)
                    for key in map(cached_header_key, file_headers or [])
                ]
                for file_headers in batch.to_pylist()
            ]
            yield pa.array(names, pa.list_(pa.string()))

    return F.arrow_udf(normalize_headers, ArrayType(StringType()))(headers)
