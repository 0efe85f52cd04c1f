"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in Spark functions,
so it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written as plain signed decimal text: digits with an optional point, or a point
# followed by digits.  Anything else (exponents, words, hex, empty text) is not a number.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Text to 32-bit integer, the way a non-ANSI cast treated it, with junk as null.

    The value is trimmed of spaces; text matching ``PLAIN_DECIMAL`` is truncated toward
    zero by dropping its fractional digits, so no rounding can creep in through a double.
    Values outside the int range, and anything that is not a plain decimal, become null.
    """
    text = F.trim(col_of(c).cast("string"))
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(PLAIN_DECIMAL), whole.try_cast("int")).cast("int")


def is_medal(medal: str | Column, no_medal: str = "NA") -> Column:
    """True when the medal text is present and not exactly the no-medal marker."""
    m = col_of(medal)
    return m.isNotNull() & (m != F.lit(no_medal))


def presence_count(medal: str | Column, no_medal: str = "NA") -> Column:
    """1 for a medal, else 0 (case- and space-sensitive comparison with the marker)."""
    return F.when(is_medal(medal, no_medal), F.lit(1)).otherwise(F.lit(0)).cast("int")


def differs(left: Column, right: Column) -> Column:
    """Null-safe inequality: null equals null, null differs from any value."""
    return ~left.eqNullSafe(right)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """OR of null-safe inequalities; false for an empty list."""
    if not pairs:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [differs(x, y) for x, y in pairs])


def round_half_up_int(c: str | Column) -> Column:
    """Round to the nearest integer with halves away from zero (24.5 gives 25)."""
    return F.round(col_of(c), 0).cast("int")


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal without time zone, so results never depend on the session zone."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = _dt.datetime.fromisoformat(str(value)).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


# One CSV field preceded by its separator: a closed quoted field (quotes doubled inside),
# a quoted field left open until the end of the line, or unquoted text without commas.
# The unrolled form of the quoted alternatives keeps the regex engine from recursing per
# character on long fields.
_CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|"[^"]*(?:""[^"]*)*$|[^,]*)'
_CLOSED_QUOTED = r'^"[^"]*(?:""[^"]*)*"$'


def csv_tokens(line: str | Column) -> Column:
    """Split one CSV line into its raw fields (quotes still in place).

    A separator is prepended so every field, the first included, follows a comma; each
    regex match then consumes at least one character and empty fields are kept.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), col_of(line)), F.lit(_CSV_FIELD), 1)


def csv_unquote(token: Column) -> Column:
    """Value of one raw CSV field: empty means null, quotes removed, doubled quotes halved.

    A field whose quote is never closed runs to the end of the line and keeps its text.
    """
    quoted = token.startswith('"')
    closed = token.rlike(_CLOSED_QUOTED)
    return (
        F.when(token == F.lit(""), F.lit(None).cast("string"))
        .when(quoted & closed, F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')))
        .when(quoted, F.replace(token.substr(F.lit(2), F.length(token)), F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def csv_fields(line: str | Column) -> Column:
    """All values of a CSV line as ``array<string>``, with nulls for empty fields."""
    return F.transform(csv_tokens(line), csv_unquote)


def csv_open_quote(tokens: Column) -> Column:
    """True when a line, given as its raw tokens, ends inside a quoted field."""
    return F.exists(tokens, lambda t: t.startswith('"') & ~t.rlike(_CLOSED_QUOTED))
