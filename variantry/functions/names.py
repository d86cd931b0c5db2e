"""Extract experiment metadata from input file names and build output file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from variantry.functions.text import title_case

PARTNER_PREFIX = "parceiro"
REPORT_SUFFIX = "_report.md"
CHART_SUFFIX = "_charts.svg"
REPORTS_FOLDER = "reports"
PLOTS_FOLDER = "plots"

_MAX_NAME_BYTES = 255
_DIGEST_LENGTH = 16


def has_csv_suffix(file_name: Column | str) -> Column:
    """Check whether the file name has the '.csv' extension required for analysis (case-insensitive)."""
    return F.regexp_like(file_name, F.lit(r"(?i)\.csv\z"))


def file_stem(file_name: Column | str) -> Column:
    """Strip the last extension from a file name. A leading or trailing dot does not start an extension."""
    return F.regexp_replace(file_name, r"(?!\A)\.[^.]+\z", "")


def experiment_name(file_name: Column | str) -> Column:
    """The display name: 'cupom_01_parceiroA.csv' gives 'Cupom 01 Parceiroa'."""
    return title_case(F.translate(file_stem(file_name), "_", " "))


def extract_partner_name(file_name: Column | str) -> Column:
    """Return the stem's tokens that start with ``PARTNER_PREFIX``, or else its last token, in title case."""
    tokens = F.split(file_stem(file_name), "_")
    partner_name = F.array_join(
        F.filter(tokens, lambda token: F.lower(token).startswith(PARTNER_PREFIX)), " "
    )
    return title_case(
        F.coalesce(F.nullif(partner_name, F.lit("")), F.element_at(tokens, -1))
    )


def report_file(name: Column | str) -> Column:
    """Build the report file name from an experiment's display name."""
    return _output_file_name(name, REPORT_SUFFIX)


def chart_file(name: Column | str) -> Column:
    """Build the chart file name from an experiment's display name."""
    return _output_file_name(name, CHART_SUFFIX)


def sidecar_file_name(report_name: Column | str, suffix: str) -> Column:
    """Build a sidecar file name by replacing the report suffix with ``suffix``."""
    return F.concat(
        F.left(report_name, F.length(report_name) - len(REPORT_SUFFIX)), F.lit(suffix)
    )


def stored_name(name: Column) -> Column:
    """Return ``name``, or its hash plus a sanitized suffix if it is too long or could allow path traversal."""
    is_safe = ~name.rlike(r"[/\\\x00]|\A\.*\z") & (
        F.octet_length(name) <= _MAX_NAME_BYTES
    )
    safe_suffix = F.right(
        F.regexp_replace(name, r"[/\\\x00]", "_"),
        F.lit((_MAX_NAME_BYTES - _DIGEST_LENGTH - 1) // 4),
    )
    return F.when(is_safe, name).otherwise(
        F.concat_ws("-", F.substring(F.sha2(name, 256), 1, _DIGEST_LENGTH), safe_suffix)
    )


def stored_path(path: Column) -> Column:
    """Sanitize each segment of a relative ``path`` with :func:`stored_name`."""
    return F.array_join(
        F.transform(F.array_remove(F.split(path, "/"), ""), stored_name), "/"
    )


def encode_link_target(name: Column) -> Column:
    """Percent-encode the characters of a file name that are special in a Markdown link target or URL."""
    special_chars = r"\x00-\x20\"#%&()<>?\[\]`|"
    tokens = F.regexp_extract_all(
        name, F.lit(f"[{special_chars}]|[^{special_chars}]+"), 0
    )
    encoded = F.transform(
        tokens,
        lambda token: (
            F.when(
                token.rlike(f"[{special_chars}]"),
                F.format_string("%%%02X", F.ascii(token)),
            ).otherwise(token)
        ),
    )
    return F.array_join(encoded, "")


def _output_file_name(name: Column | str, suffix: str) -> Column:
    return F.concat(F.translate(F.lower(name), " ", "_"), F.lit(suffix))
