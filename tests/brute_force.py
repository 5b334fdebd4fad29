"""Pure-Python reference implementations used to verify the Spark file parsers."""

import csv
import io
import json
import re

from serialis.operators.journals import FIELDS, VERSION_FIELDS
from serialis.sources.journal_csv import HEADERS, REQUIRED_HEADERS

EOF_MARKER = "end of file"


def csv_lines(text):
    """Parse CSV text into lists of fields, header first, or return ``None`` if it is malformed."""
    marked_text = (text or "").removeprefix("\ufeff") + f"\n{EOF_MARKER}"
    *lines, last_line = filter(None, csv.reader(io.StringIO(marked_text, newline="")))
    is_well_formed = (
        last_line == [EOF_MARKER] and lines and max(map(len, lines)) == len(lines[0])
    )
    return lines if is_well_formed else None


def csv_records(text):
    """Parse CSV text into dicts keyed by short column name, or return ``None`` if it is invalid."""
    lines = csv_lines(text)
    if not lines or not set(REQUIRED_HEADERS) <= set(lines[0]):
        return None
    raw_rows = [dict(zip(lines[0], line)) for line in lines[1:]]
    return [
        {name: row.get(header, "") for header, name in HEADERS.items()}
        for row in raw_rows
    ]


def json_records(text):
    """Parse JSON records, defaulting missing lists to empty, or return ``None`` if invalid."""
    try:
        records = json.loads(text or "")
    except ValueError:
        return None
    if not isinstance(records, list) or not all(
        isinstance(item, dict) for item in records
    ):
        return None
    list_fields = ("identifiers", "categories", "areas")
    records = [{name: item.get(name) or [] for name in list_fields} for item in records]
    for record in records:
        if not all(isinstance(value, list) for value in record.values()):
            return None
        if not all(isinstance(entry, dict | None) for entry in record["categories"]):
            return None
    return records


def expected_stored_journals(files):
    """Return the expected journal store rows after ingesting these files."""
    seen, rows = set(), []
    for file in sorted(files, key=lambda file: file["file_id"]):
        dedup_key = file["source_no"], file["file_text"]
        records = None if dedup_key in seen else csv_records(file["file_text"])
        seen.add(dedup_key)
        rows += [
            {
                "source_no": file["source_no"],
                "file_id": file["file_id"],
                "row_no": row_no,
                "journal_ids": ", ".join(
                    filter(None, (row["issn"].strip(), row["eissn"].strip()))
                ),
                "title": row["title"],
                "languages": row["languages"],
                "publisher": row["publisher"],
                "seal": row["seal"].lower() == "yes",
                "license": row["license"],
                "apc": row["apc"].lower() == "yes",
            }
            for row_no, row in enumerate(records or ())
        ]
    return rows


def expected_stored_assignments(files):
    """Return the expected category store rows after ingesting these files, in storage order."""
    valid_files = [
        file for file in files if json_records(file["file_text"]) is not None
    ]
    latest_upload_by_source = dict(
        sorted((file["source_no"], file["upload_no"]) for file in valid_files)
    )
    return [
        {
            "source_no": file["source_no"],
            "upload_no": file["upload_no"],
            "file_id": file["file_id"],
            "internal_id": f"cat-{position}",
            "journal_ids": ", ".join(
                issn for issn in record["identifiers"] if issn is not None
            ),
            "category": (entry or {}).get("id"),
            "quartile": (entry or {}).get("quartile"),
            "area": area,
        }
        for file in sorted(valid_files, key=lambda file: file["file_id"])
        if file["upload_no"] == latest_upload_by_source[file["source_no"]]
        for position, record in enumerate(json_records(file["file_text"]))
        for entry in record["categories"]
        for area in record["areas"]
    ]


def build_expected_catalog(journal_files, category_files):
    """Return each journal's expected fields, categories and areas, along with their sources."""
    assignments = expected_stored_assignments(category_files)
    assignments = [
        row for row in assignments if None not in (row["category"], row["area"])
    ]
    rows_by_id, catalog = {}, []
    for row in sorted(
        expected_stored_journals(journal_files), key=lambda row: row["source_no"]
    ):
        if re.fullmatch(
            r"\d{4}-\d{3,4}X?(\s*,\s*\d{4}-\d{3,4}X?)*", row["journal_ids"], re.ASCII
        ):
            rows_by_id.setdefault(row["journal_ids"], []).append(row)

    for journal_ids, rows in rows_by_id.items():
        version_rows = [
            row
            for row in rows
            if all(row[name] == rows[0][name] for name in VERSION_FIELDS)
        ]
        languages = [
            name.strip() for row in version_rows for name in row["languages"].split(",")
        ]
        journal = rows[0] | {"languages": list(dict.fromkeys(filter(None, languages)))}
        candidate_keys = [journal_ids.lower(), *journal_ids.lower().split(", ")]
        matches = {}
        for row in assignments:
            if (key := row["journal_ids"].lower()) in candidate_keys:
                matches.setdefault(
                    (row["source_no"], candidate_keys.index(key)), []
                ).append(row)
        (source_no, _), best_matches = min(matches.items(), default=((None, None), []))
        quartiles = sorted(
            {row["category"]: row["quartile"] for row in best_matches}.items()
        )
        subjects = quartiles, sorted({row["area"] for row in best_matches})
        catalog.append(
            [*map(journal.get, FIELDS), *subjects, journal["source_no"], source_no]
        )
    return catalog
