"""Readers, writers and the versioned publish step."""

from outlay.sources.publish import (
    append,
    commit,
    commits,
    committed_tags,
    current_commit,
    current_version,
    publish,
    read_appended,
    read_published,
    stage,
    stamp,
)
from outlay.sources.readers import (
    conform_raw,
    is_csv_path,
    location_from_json,
    read_table,
    resolve_source,
    scan_csv,
    scan_parquet,
    scan_source,
    table_path,
)
from outlay.sources.views import register_view
from outlay.sources.workspace import new_run_dir, shared_dir
from outlay.sources.writers import write_rows, write_summary

__all__ = [
    "append",
    "commits",
    "committed_tags",
    "read_appended",
    "commit",
    "current_commit",
    "conform_raw",
    "current_version",
    "is_csv_path",
    "location_from_json",
    "new_run_dir",
    "publish",
    "read_published",
    "read_table",
    "register_view",
    "resolve_source",
    "scan_csv",
    "scan_parquet",
    "scan_source",
    "shared_dir",
    "stage",
    "stamp",
    "table_path",
    "write_rows",
    "write_summary",
]
