"""Text clean-up used on raw request fields.

Clients send names and codes with stray spaces, tabs, line breaks and
no-break spaces.  Trimming strips every Unicode white-space character (the
same set a browser's ``String.prototype.trim`` strips), not only ASCII spaces
as Spark's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters plus the byte-order mark, as one regex class:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000, U+FEFF.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)
TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def utrim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, TRIM_PATTERN, "")


def norm_code(col: Column | str) -> Column:
    """A promotion or ticket code as stored: trimmed and upper-cased."""
    return F.upper(utrim(col))


def blank_to_null(col: Column) -> Column:
    """NULL when the text is empty."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def is_missing_text(col: Column) -> Column:
    """A required text field is missing when NULL or empty (white space counts as present)."""
    return col.isNull() | (col == "")
