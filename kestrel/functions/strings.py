"""String expressions: literal splitting, white-space trimming and quote-aware CSV fields.

Every function returns a ``Column`` built from Spark built-ins, so it compiles into
whole-stage code and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip_ws``: space, tab, line feed, vertical tab, form feed and
# carriage return.
_WS_CLASS = r"[ \t\n\x0B\f\r]"

# One CSV field preceded by its separator.  Matched against ',' + line, so every match
# consumes exactly one separator: a field that opens with a quote runs to the closing quote
# (a doubled quote is an escaped quote) or, unclosed, to the end of the line; any other field
# runs to the next comma, and a quote inside it is literal.  The quoted body is written as an
# unrolled possessive loop so that a very long field (an unclosed quote can run over many
# joined lines) is matched without deep regex recursion.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"|$)[^,]*+|[^,]*+)'

# A finite decimal number: optional sign, digits with an optional fraction, optional
# exponent.  Text such as 'nan', 'inf', '1_000', '$85' or '1d' does not match.
_DECIMAL_TRIMMED = (rf"^{_WS_CLASS}*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
                    rf"{_WS_CLASS}*\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of the plain text ``sep``; empty pieces are kept.

    ``'a; ; b; '`` split on ``'; '`` gives ``['a', '', 'b', '']``; ``''`` gives ``['']`` and
    NULL stays NULL.
    """
    return F.split(_col(c), r"\Q" + sep + r"\E", -1)


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, carriage returns)."""
    return F.regexp_replace(_col(c), rf"^{_WS_CLASS}+|{_WS_CLASS}+\z", "")


def strip_ws_left(c: Column | str) -> Column:
    """Remove leading white space (spaces, tabs, line breaks, carriage returns)."""
    return F.regexp_replace(_col(c), rf"^{_WS_CLASS}+", "")


def csv_raw_fields(line: Column | str) -> Column:
    """Split one CSV line at the commas outside double quotes, keeping the quotes.

    Empty fields are kept, including a trailing one.  Use :func:`csv_unquote` on a field to
    get its text.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def csv_unquote(field: Column | str) -> Column:
    """Text of one raw CSV field: a quoted field loses its quotes and ``""`` becomes ``"``.

    An unclosed quote keeps everything after it; text after a closing quote is appended.
    """
    f = _col(field)
    pattern = r'(?s)^"([^"]*+(?:""[^"]*+)*+)("?)(.*)$'
    body = F.regexp_extract(f, pattern, 1)
    tail = F.regexp_extract(f, pattern, 3)
    unquoted = F.concat(F.regexp_replace(body, '""', '"'), tail)
    return F.when(f.startswith('"'), unquoted).otherwise(f)


def csv_fields(line: Column | str) -> Column:
    """All fields of a CSV line as text, quote-aware (see :func:`csv_raw_fields`)."""
    return F.transform(csv_raw_fields(line), csv_unquote)


def csv_field_at(line: Column | str, pos: int) -> Column:
    """Zero-based field ``pos`` of a CSV line, quote-aware; NULL when the line is shorter."""
    return csv_unquote(F.get(csv_raw_fields(line), F.lit(pos)))


def plain_field_at(line: Column | str, pos: int, sep: str = ",") -> Column:
    """Zero-based piece ``pos`` of a plain split at ``sep``, quotes ignored; NULL if short."""
    return F.get(split_literal(line, sep), F.lit(pos))


def parse_finite_double(text: Column | str) -> Column:
    """The text, trimmed, as a double when it is a finite decimal number, else NULL.

    The text is read by a single regular expression (which also trims it), so an expensive
    input expression is evaluated once.
    """
    digits = F.regexp_extract(_col(text), _DECIMAL_TRIMMED, 1)
    value = digits.try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)
