"""Scalar text expressions, all native Spark ``Column`` functions.

Spark's ``length`` counts Unicode code points and ``octet_length`` UTF-8 bytes, which are
the two coordinate systems the jobs use: code points for cuts and budgets, bytes for spans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the separators U+001C-U+001F.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+\z"


def strip_ws(col: Column) -> Column:
    """Remove white space (Python ``str.strip`` semantics) from both ends."""
    return F.regexp_replace(col, F.lit(_STRIP_RE), F.lit(""))


def extension(path: Column) -> Column:
    """Text after the last '.' of the path, or the whole path when it has none."""
    return F.substring_index(path, ".", -1)


def count_char(col: Column, ch: str) -> Column:
    """Number of occurrences of one character."""
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("int")


def count_newlines(col: Column) -> Column:
    return count_char(col, "\n")


def line_count(col: Column) -> Column:
    """'\\n' count plus one: a trailing newline adds an empty last line."""
    return count_newlines(col) + F.lit(1)


def collapse_blank_lines(col: Column) -> Column:
    """Replace every run of two or more newlines with exactly two."""
    return F.regexp_replace(col, F.lit("\n{2,}"), F.lit("\n\n"))


def normalise_newlines(col: Column) -> Column:
    """Text-mode newline handling: CRLF, then any lone CR, becomes LF."""
    return F.regexp_replace(F.replace(col, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def short_model_name(model: Column) -> Column:
    """Drop one leading 'accounts/<owner>/models/' from a hosted model name."""
    return F.regexp_replace(model, F.lit(r"^accounts/[^/]*/models/"), F.lit(""))


def model_basename(model: Column) -> Column:
    """Last path segment of a model name, used for folder names."""
    return F.substring_index(model, "/", -1)


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def byte_slice(text: Column, start: Column, end: Column | None = None) -> Column:
    """Decode the UTF-8 bytes [start, end) of ``text`` (0-based, end exclusive)."""
    raw = F.encode(text, "UTF-8")
    if end is None:
        piece = F.substring(raw, start + F.lit(1), F.octet_length(text) + F.lit(1))
    else:
        piece = F.substring(raw, start + F.lit(1), end - start)
    return F.decode(piece, "UTF-8")


def snap_left(s: Column, index: Column) -> Column:
    """Nearest letter or digit at or before the clamped index; 0 when there is none."""
    n = F.length(s)
    i = F.greatest(F.lit(0), F.least(n - F.lit(1), index))
    head = F.substring(s, F.lit(1), i + F.lit(1))
    found = F.regexp_extract(head, r"(?s)^(.*)[\p{L}\p{N}]", 1)
    return F.when(F.regexp_like(head, F.lit(r"[\p{L}\p{N}]")), F.length(found)).otherwise(F.lit(0))


def snap_right(s: Column, index: Column) -> Column:
    """Nearest letter or digit at or after the clamped index; ``len - 1`` when there is none."""
    n = F.length(s)
    i = F.greatest(F.lit(0), F.least(n - F.lit(1), index))
    tail = F.substring(s, i + F.lit(1), n + F.lit(1))
    skip = F.length(F.regexp_extract(tail, r"(?s)^([^\p{L}\p{N}]*)", 1))
    return F.when(F.regexp_like(tail, F.lit(r"[\p{L}\p{N}]")), i + skip).otherwise(n - F.lit(1))


def nth_occurrence(s: Column, ch: str, n: Column) -> Column:
    """0-based position of the n-th ``ch``; 0 when there are fewer than n (or n < 1)."""
    count = count_char(s, ch)
    pos = F.length(F.call_function("substring_index", s, F.lit(ch), n))
    return F.when((n >= F.lit(1)) & (count >= n), pos).otherwise(F.lit(0))


def code_points(col: Column) -> Column:
    """Array of the code points of a string (emoji count once)."""
    return F.transform(F.regexp_extract_all(col, F.lit("(?s)."), 0), lambda c: F.ascii(c))


def json_array_key(*cols: Column) -> Column:
    """A text key over several columns that keeps null apart from '' and from each other."""
    return F.to_json(F.array(*cols))


def text_between_points(text: Column, start_row: Column, start_col: Column, end_row: Column,
                        end_col: Column) -> Column:
    """Text between two 0-based (row, column) points, columns counted in UTF-8 bytes."""
    lines = F.split(text, "\n", -1)
    rows = F.slice(lines, start_row + F.lit(1), end_row - start_row + F.lit(1))
    block = F.array_join(rows, "\n")
    head_bytes = start_col
    last_line = F.element_at(rows, -1)
    cut_end = F.octet_length(block) - F.octet_length(last_line) + end_col
    return byte_slice(block, head_bytes, cut_end)
