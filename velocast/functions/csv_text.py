"""CSV rules for trip files landed as text lines.

A file is the lines of one (source_path, member_name), line 1 being the header.
One trailing carriage return is removed from each line and a leading byte-order
mark from the header; empty lines are skipped; fields are split on commas, where
a double-quoted field may hold commas and a doubled quote stands for one quote.
Quotes are removed and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a separating comma: a quoted field that ends at a comma or at
# the end of the line, else any run of non-comma characters. Possessive loops keep
# very long quoted names from backtracking.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'

# Values treated as a missing station id, as the project's CSV readers do.
NULL_TOKENS = ["NA", "N/A", "NULL", "NaN"]


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(line)


def strip_bom(header: Column) -> Column:
    """Remove a leading U+FEFF from a header line."""
    return F.when(header.startswith("\ufeff"), header.substr(F.lit(2), F.char_length(header))).otherwise(header)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field.substr(F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.rlike(_QUOTED), inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_fields(line: Column) -> Column:
    """Split one cleaned CSV line into an array of unquoted fields (empty -> null)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def station_text(value: Column) -> Column:
    """A station key as written, with the usual missing-value spellings as null."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def is_decimal_text(value: Column) -> Column:
    """True when the text is a plain decimal number such as 600, -3 or 12.5."""
    return value.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z")
