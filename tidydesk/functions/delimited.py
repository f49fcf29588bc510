"""CSV field splitting, header normalisation and escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Replacements applied during header normalisation, after trimming and lower-casing.
HEADER_REPLACEMENTS = {" ": "_", "%": "pct"}

# Escape sequences for quoted exports. The backslash itself is escaped separately.
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def _replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), _replace(inner, '""', '"')).otherwise(field)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields, or return null if it has stray or unclosed quotes.

    Fields may be double-quoted, with embedded quotes doubled; backslashes are literal. Spark's CSV
    parser silently repairs invalid quoting, which would hide malformed lines.
    """
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(quoted_fields, _unquote)
    )


def header_name(field: ColumnOrName) -> Column:
    """Normalise a header field to a column name: `` Adherence % `` becomes ``adherence_pct``."""
    name = F.lower(F.trim(field))
    for old, new in HEADER_REPLACEMENTS.items():
        name = _replace(name, old, new)
    return name


def quote_text(text: ColumnOrName) -> Column:
    """Quote text as a single-line CSV field, doubling quotes and escaping backslashes and line breaks."""
    escaped = _replace(_replace(text, "\\", "\\\\"), '"', '""')
    for character, sequence in _ESCAPES.items():
        escaped = _replace(escaped, character, sequence)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def unescape_text(text: ColumnOrName) -> Column:
    """Decode the escape sequences written by :func:`quote_text` in an already unquoted field."""
    text = as_column(text)
    # Temporarily replace escaped backslashes with a sentinel that is not a valid escape sequence,
    # so they are not mistaken for the start of another sequence.
    unescaped = _replace(text, "\\\\", r"\_")
    for character, sequence in _ESCAPES.items():
        unescaped = _replace(unescaped, sequence, character)
    return F.when(text.contains("\\"), _replace(unescaped, r"\_", "\\")).otherwise(text)
