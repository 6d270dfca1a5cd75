"""Column functions that split ``;``-separated CSV records into fields.

A record is split with one Java regular expression, evaluated by Spark's
``regexp_extract_all``. A field is either quoted (``"..."`` with ``""``
standing for one quote, separators and line breaks allowed inside) or
unquoted (anything up to the next separator). Quotes that do not open a
field are ordinary characters, as in common CSV readers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'


def field_pattern(sep: str = ";") -> str:
    """Regex matching every field of a record, empty fields included.

    The quantifiers are possessive and the quoted body is an unrolled loop, so
    long descriptions neither backtrack nor recurse deeply.
    """
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    quoted = f'"[^"]*+(?:""[^"]*+)*+"(?={s}|\\z)'
    return f"(?<=^|{s})(?:{quoted}|[^{s}]*+)"


def split_fields(record: Column, sep: str = ";") -> Column:
    """Array of the record's raw fields, still quoted. An empty record gives []."""
    return F.regexp_extract_all(record, F.lit(field_pattern(sep)), 0)


def unquote(field: Column) -> Column:
    """Field value: quotes removed and ``""`` folded; empty unquoted field is null.

    A quoted empty field (``""``) is the empty string, not null.
    """
    is_quoted = (
        field.startswith(QUOTE)
        & field.endswith(QUOTE)
        & field.rlike(r'^"[^"]*+(?:""[^"]*+)*+"\z')
    )
    body = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(is_quoted, body).when(field != "", field)
