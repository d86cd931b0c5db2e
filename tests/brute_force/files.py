"""Reference implementations that parse, validate and analyze input files and catalog experiments one at a time."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache

from tests.brute_force.experiments import decision, group_samples
from tests.facts import CELLS, MISSING_MARKERS, MONEY_CELLS, REQUIRED_COLUMNS, SYNONYMS
from tests.support import group_rows

MONEY_PATTERN = r"R\$\s*[0-9.]*[0-9][0-9.]*"
_DATE_FORMATS = {
    "9999-99-99": ["%Y-%m-%d"],
    "9999/99/99": ["%Y/%m/%d"],
    "9999-99-99 99:99:99": ["%Y-%m-%d %H:%M:%S"],
    "99/99/9999": ["%m/%d/%Y", "%d/%m/%Y"],
}


def parse_csv_records(text):
    """Parse CSV text into records, character by character. Return None if a quoted field is unterminated."""
    text = text.removeprefix("\ufeff") + "\r\n"
    records = []
    cells = [""]
    state = "start"
    line_start = 0
    for position, character in enumerate(text):
        if state == "quoted":
            state, cells[-1] = (
                ("closed", cells[-1])
                if character == '"'
                else (state, cells[-1] + character)
            )
        elif character == '"' and state != "plain":
            state, cells[-1] = "quoted", cells[-1] + '"' * (state == "closed")
        elif character == ",":
            state, cells = "start", [*cells, ""]
        elif character == "\n":
            if text[line_start:position].removesuffix("\r").strip(" "):
                records.append(cells)
            cells = [""]
            state = "start"
            line_start = position + 1
        elif not text.startswith("\r\n", position):
            state, cells[-1] = "plain", cells[-1] + character
    return None if state == "quoted" else records


def canonical_name(header):
    words = re.split(
        "[^a-z0-9]",
        re.sub("[^\0-\x7f]", "", unicodedata.normalize("NFKD", header)).lower(),
    )
    key = "_".join(word for word in words if word)
    return SYNONYMS.get(key, key)


def validate_file(file):
    """Return the file with its validation status and, if it can be parsed, its header and padded records."""
    rejected_file = file | {
        "absent_columns": [],
        "n_records": None,
        "header": [],
        "names": [],
    }
    if not file["file_name"].lower().endswith(".csv"):
        return rejected_file | {"status": "unsupported_format"}
    records = parse_csv_records(file["file_text"] or "")
    if records is None or any(len(record) > len(records[0]) for record in records):
        return rejected_file | {"status": "malformed"}
    header, *data = records or [[]]
    columns = [canonical_name(cell) for cell in header]
    missing = [name for name in REQUIRED_COLUMNS if name not in columns]
    errors = {
        "empty": not data,
        "duplicate_column": len(set(columns)) < len(columns),
        "missing_columns": missing,
    }
    status = next((name for name, failed in errors.items() if failed), "ok")
    padded_rows = (row + [""] * (len(header) - len(row)) for row in data)
    normalized_rows = [
        [None if cell in MISSING_MARKERS else cell for cell in row]
        for row in padded_rows
    ]
    return file | {
        "status": status,
        "absent_columns": missing if status == "missing_columns" else [],
        "n_records": len(data),
        "header": header,
        "names": columns,
        "records": normalized_rows,
    }


@cache
def checked_files(tables):
    return [validate_file(file) for file in tables.rows("csv_files")]


def canonical_rows(file):
    for record_no, record in enumerate(
        file["records"] if file["status"] == "ok" else [], 1
    ):
        cells = dict(zip(file["names"], record))
        required = {
            column: cells.pop(name) for column, name in zip(CELLS, REQUIRED_COLUMNS)
        }
        extras = [{"column_name": name, "cell": cell} for name, cell in cells.items()]
        yield {
            "file_id": file["file_id"],
            "record_no": record_no,
            **required,
            "extras": extras,
        }


def parse_date(text):
    for date_format in _DATE_FORMATS.get(re.sub("[0-9]", "9", text), []):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def is_valid(rows):
    all_rows_valid = all(
        all(row[column] not in (None, *MISSING_MARKERS) for column in CELLS)
        and parse_date(row["date_text"])
        and re.fullmatch("[0-9]{1,9}|-0{1,9}", row["buyers"])
        and all(re.fullmatch(MONEY_PATTERN, row[column]) for column in MONEY_CELLS)
        for row in rows
    )
    return (
        all_rows_valid
        and len(group_rows(rows, "user_group")) >= 2
        and len(group_rows(rows, "partner")) == 1
    )


def cast_row(row):
    amounts = {column: int(re.sub("[^0-9]", "", row[column])) for column in MONEY_CELLS}
    return (
        row
        | amounts
        | {"obs_date": parse_date(row["date_text"]), "buyers": int(row["buyers"])}
    )


def compute_outcome(rows):
    """Return the status of an experiment's raw string rows and, if they are valid, its variants and decision."""
    if not is_valid(rows):
        return defaultdict(lambda: None, status="invalid")
    variants = group_samples(cast_row(row) | {"experiment_id": 0} for row in rows)[0]
    return decision(variants) | {"status": "analyzed", "variants": variants}


@cache
def file_outcomes(tables):
    return [
        file
        | compute_outcome(list(canonical_rows(file)))
        | ({} if file["status"] == "ok" else {"status": file["status"]})
        for file in checked_files(tables)
    ]


def versions_by_name(files):
    """Group file versions by folder and file name, oldest first."""
    sorted_files = sorted(
        files, key=lambda file: (file["modified_at"], file["file_id"])
    )
    return list(group_rows(sorted_files, "folder_id", "file_name").values())


def watched_file_outcomes(tables):
    analyzed_files = [
        file for file in file_outcomes(tables) if file["status"] == "analyzed"
    ]
    current_ids = {
        versions[-1]["file_id"] for versions in versions_by_name(analyzed_files)
    }
    return [
        file | {"is_current": file["file_id"] in current_ids}
        for file in file_outcomes(tables)
    ]


def merged_register(tables):
    for versions in versions_by_name(
        file for file in checked_files(tables) if file["status"] == "ok"
    ):
        counts = [
            Counter(
                tuple(row[column] for column in CELLS) for row in canonical_rows(file)
            )
            for file in versions
        ]
        *_, previous, current = Counter(), *counts
        yield versions[-1] | {
            "n_versions": len(versions),
            "n_rows": current.total(),
            "n_added": (current - previous).total(),
            "n_removed": (previous - current).total(),
        }


def build_labels(file_name, experiment_name=None, partner=None):
    dot_index = file_name.rfind(".")
    parts = (
        (file_name[:dot_index] if 0 < dot_index < len(file_name) - 1 else file_name)
        .title()
        .split("_")
    )
    name = experiment_name or " ".join(parts)
    inferred_partner = " ".join(
        [part for part in parts if part.startswith("Parceiro")] or parts[-1:]
    )
    return {
        "experiment_name": name,
        "partner": partner or inferred_partner,
        "report_file": "_".join([*name.lower().split(" "), "report.md"]),
    }


@cache
def catalog_outcomes(tables):
    """Return every catalog entry with its labels and outcome, keyed by experiment id."""
    rows = group_rows(tables.rows("experiment_rows"), "experiment_id")
    return {
        entry["experiment_id"]: compute_outcome(rows[entry["experiment_id"]])
        | entry
        | build_labels(entry["file_name"])
        for entry in tables.rows("experiment_catalog")
    }
