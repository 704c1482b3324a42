"""CSV files held as text in a column, cut into records and fields inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = ",\n\r"
#: Stand-ins for the characters above inside quotes: code points that Unicode keeps out of all text.
_HIDDEN = "﷐﷑﷒"


def split_records(body: Column) -> Column:
    """The records of a CSV text as an array of field arrays; blank lines are no records.

    Fields may stand in quotes and then hold commas, line breaks and doubled quotes. Cut at every
    quote, a text lies outside and inside quotes by turns (a doubled quote opens an empty part), so
    the marks inside can be hidden before records and fields are cut.
    """
    parts = F.transform(F.split(body, '"'), lambda part, i: F.when(i % 2 == 1, F.translate(part, _SPECIAL, _HIDDEN)).otherwise(part))
    lines = F.filter(F.split(F.array_join(parts, '"'), "\r?\n"), lambda line: F.trim(line) != "")
    return F.transform(lines, lambda line: F.transform(F.split(line, ","), _field))


def _field(text: Column) -> Column:
    shown = F.translate(text, _HIDDEN, _SPECIAL)
    inner = F.replace(F.substring(shown, F.lit(2), F.length(shown) - 2), F.lit('""'), F.lit('"'))
    return F.when(shown.startswith('"') & shown.endswith('"') & (F.length(shown) > 1), inner).otherwise(shown)


def canonical_name(name: Column) -> Column:
    """Column name in lower case, with runs of spaces, line breaks and marks as single underscores."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), "[^0-9a-z]+", "_"), "^_|_$", "")
