"""Column expressions for parsing slash-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, regexp_replace, substring_index


def file_key(path: Column | str) -> Column:
    """Return the lowercased base name, including the extension."""
    return lower(substring_index(path, "/", -1))


def file_stem(path: Column | str) -> Column:
    """Return the lowercased base name without its last extension."""
    return regexp_replace(file_key(path), r"\.[^.]*\z", "")


def folder_name(path: Column | str) -> Column:
    """Return the name of the file's parent directory."""
    return regexp_extract(path, r"([^/]*)/[^/]*\z", 1)
