"""Column expressions over schedule texts.

A schedule entry looks like ``9:0-17:30``: an opening and a closing time, unpadded, joined by
``-``. After trailing ``-`` characters are removed, the entry splits at every ``-`` into pieces;
the first piece is the opening time and the second the closing time. A time text is one or two
ASCII digits, ``:``, one or two ASCII digits, then only ``:`` characters.

Each question about an entry is answered by one anchored regular expression over the raw entry,
so no intermediate strings or arrays are built per row and the expressions stay small enough for
whole-stage code generation across all seven days. Everything is a built-in Spark expression and
constant-folds when given literals.

Times are handled as an integer key ``hh * 100 + mm``. For the two-digit fields a valid time has,
the key sorts exactly like the zero-padded ``HH:MM`` text and formats back to it unchanged, also for
out-of-range values such as ``25:99``, which are accepted as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = "([0-9]{1,2}):([0-9]{1,2}):*"

# A whole text that is one valid time.
TIME_PATTERN = rf"^{_TIME}\z"
# An entry whose first piece is a valid time.
OPENING_PATTERN = rf"^{_TIME}(?:-|\z)"
# An entry whose second piece is a valid time.
CLOSING_PATTERN = rf"^[^-]*-{_TIME}(?:-|\z)"
# An entry of exactly two pieces, both valid times.
BOTH_PATTERN = rf"^{_TIME}-{_TIME}-*\z"
# An entry of exactly two pieces.
TWO_PARTS_PATTERN = r"^[^-]*-[^-]+-*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key(text: Column, pattern: str, hh_group: int, mm_group: int) -> Column:
    hh = F.regexp_extract(text, pattern, hh_group)
    mm = F.regexp_extract(text, pattern, mm_group)
    return F.when(hh != "", hh.cast("int") * 100 + mm.cast("int"))


def time_key(text: Column | str) -> Column:
    """Integer ``hh * 100 + mm`` of a time text, or null when the text is not a valid time."""
    return _key(_col(text), TIME_PATTERN, 1, 2)


def format_time_key(key: Column | str) -> Column:
    """``HH:MM`` text of a time key; null stays null."""
    k = _col(key)
    return F.when(k.isNotNull(), F.format_string("%02d:%02d", F.floor(k / 100).cast("int"), k % 100))


def normalize_time(text: Column | str) -> Column:
    """Zero-padded ``HH:MM`` of a time text such as ``9:0``; null when it is not a valid time."""
    return format_time_key(time_key(text))


def schedule_pieces(entry: Column | str) -> Column:
    """The ``-`` separated pieces of an entry after trailing ``-`` characters are removed."""
    return F.split(F.regexp_replace(_col(entry), r"-+\z", ""), "-", -1)


def opening_key(entry: Column | str) -> Column:
    """Time key of the first piece; null if the entry is null or the piece is not a valid time."""
    return _key(_col(entry), OPENING_PATTERN, 1, 2)


def closing_key(entry: Column | str) -> Column:
    """Time key of the second piece; null if there is none or it is not a valid time."""
    return _key(_col(entry), CLOSING_PATTERN, 1, 2)


def has_two_parts(entry: Column | str) -> Column:
    """True when the entry has exactly two pieces; null for a null entry."""
    return _col(entry).rlike(TWO_PARTS_PATTERN)


def is_usable(entry: Column | str) -> Column:
    """True when the entry has exactly two pieces and both are valid times; null for a null entry."""
    return _col(entry).rlike(BOTH_PATTERN)


def open_at(entry: Column | str, at_key: Column) -> Column:
    """Whether a listing with this day entry is open at the instant with time key ``at_key``.

    The entry must have exactly two pieces, both valid times: opening ``o`` and closing ``c``.
    Opening is inclusive and closing exclusive. A closing time before the opening time means the
    listing stays open until midnight; the hours after midnight count for no day. Equal opening
    and closing times mean it never opens. Anything unusable, and a null ``at_key``, is closed.
    """
    return open_between(*open_interval(entry), at_key)


def open_between(o: Column, c: Column, at_key: Column) -> Column:
    """:func:`open_at` for the opening and closing keys of an entry, as :func:`open_interval` gives them."""
    return F.coalesce(o.isNotNull() & (o <= at_key) & ((c > at_key) | (c < o)), F.lit(False))


def open_interval(entry: Column | str) -> tuple[Column, Column]:
    """(opening, closing) keys of an entry that can be open at all; both null otherwise."""
    e = _col(entry)
    return _key(e, BOTH_PATTERN, 1, 2), _key(e, BOTH_PATTERN, 3, 4)


def literal_time_key(t: str) -> Column:
    """Time key of a query time given as text; folds to a constant, null if not valid."""
    return time_key(F.lit(t))
