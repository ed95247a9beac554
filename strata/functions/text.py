"""Text helpers: customer e-mail normalization and object-key parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces, then lower-case with Unicode rules.

    Tabs and other white space stay; an all-space value becomes ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def file_name(key: Column | str) -> Column:
    """Text after the last '/', '' for folder keys."""
    c = F.col(key) if isinstance(key, str) else key
    return F.substring_index(c, "/", -1)


def folder(key: Column | str) -> Column:
    """The key up to and including its last '/', '' when it has none."""
    c = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(c, r"^(.*/)", 1)


def extension(name: Column | str) -> Column:
    """Text after the last '.' of a file name, lower-cased; '' when there is none."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(F.instr(c, ".") > 0, F.lower(F.substring_index(c, ".", -1))).otherwise(F.lit(""))


def format_label(ext: Column | str) -> Column:
    """'parquet', 'orc' or 'other' from a lower-case extension."""
    c = F.col(ext) if isinstance(ext, str) else ext
    return F.when(c == "parquet", "parquet").when(c == "orc", "orc").otherwise("other")


def is_data_file(key: Column | str) -> Column:
    """A key whose last part is visible (no leading '_' or '.') and ends in .parquet or .orc.

    The suffix test is case-sensitive, so '.PARQUET' does not count.
    """
    name = file_name(key)
    return (
        ~name.startswith("_")
        & ~name.startswith(".")
        & (name.endswith(".parquet") | name.endswith(".orc"))
    )
