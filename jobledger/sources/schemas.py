"""Input table schemas and column groups shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

# The standard layout of a tracker sheet, columns A to P.
HEADERS = (
    "Apply",
    "Posted Date",
    "Company",
    "Role",
    "City",
    "Source",
    "Send via",
    "CV Version",
    "Salary",
    "Salary Expectation",
    "Core Requirements",
    "Requirements Gap",
    "Note",
    "Age",
    "URL",
    "Priority",
)


def header_to_column_name(header: str) -> str:
    """Convert a sheet header to its snake_case column name."""
    return header.lower().replace(" ", "_")


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


CELL_COLUMNS = tuple(header_to_column_name(header) for header in HEADERS)
TEXT_CELL_COLUMNS = CELL_COLUMNS[1:]

DETAIL_FIELDS = (
    "title",
    "company",
    "location",
    "work_type",
    "classifications",
    "full_description",
)
JOB_ATTRIBUTES = (
    "title",
    "company",
    "location",
    "classification",
    "work_type",
    "salary",
    "full_description",
    "url",
    "posted",
)
JOB_FIELDS = ("job_id", *JOB_ATTRIBUTES)
RECORD_FIELDS = (*JOB_FIELDS, "core_requirements")

PAGE_KEY = ("run_id", "url")
LISTING_KEY = ("search_id", "page", "pos")
LISTING_ORDER = ("started_at", *LISTING_KEY)
RECORD_KEY = ("run_id", "pos")
RECORD_ORDER = ("saved_at", *RECORD_KEY)
ROW_KEY = ("sheet_id", "row_no")

LISTING_KEY_SCHEMA = "search_id bigint, page int, pos int"
CELLS_SCHEMA = f"apply boolean, {string_columns_ddl(TEXT_CELL_COLUMNS)}"

INPUT_SCHEMAS = {
    "searches": (
        "search_id bigint, run_id string, sheet_id bigint, started_at timestamp_ntz, "
        "query string, daterange int, max_pages int"
    ),
    "captures": "run_id string, url string, captured_at timestamp_ntz, body string",
    "model_replies": "run_id string, job_id string, replied_at timestamp_ntz, body string",
    "saved_jobs": (
        f"run_id string, pos int, sheet_id bigint, saved_at timestamp_ntz, {string_columns_ddl(RECORD_FIELDS)}"
    ),
    "snapshot_files": "file_path string, sheet_id bigint, content string",
    "tracker": f"sheet_id bigint, row_no bigint, run_id string, {CELLS_SCHEMA}",
    "sheet_reads": f"sheet_id bigint, read_at timestamp_ntz, row_no bigint, {CELLS_SCHEMA}",
    "sheets": (
        "sheet_id bigint, spreadsheet_name string, worksheet_name string, "
        "headers array<string>, skills array<string>"
    ),
    "run_log": "sheet_id bigint, log_line string",
    "lexicon": "term string, kind string",
    "headings": "heading string, kind string",
    "pages": "page_id bigint, url string, html string",
}
