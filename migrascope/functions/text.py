"""String rules of the migration tools, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters U+0000..U+0020, the set Java's String.trim() removes at both ends.
_JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A decimal Java double literal: optional sign, NaN, Infinity, or digits with optional point, exponent
# and type suffix, with characters <= U+0020 allowed around it.  Anchored with \A and \z: in Java's
# regular expressions ``$`` also matches before a final line terminator.
JAVA_DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)[\x00-\x20]*\z"
)

# A content hash: exactly 32 hexadecimal characters, nothing around them (not even a final newline).
HASH_PATTERN = r"\A[0-9a-fA-F]{32}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove every character <= U+0020 from both ends (Spark's plain ``trim`` removes only spaces).

    A character-set trim, not a regular expression: it runs once per value in generated code.
    """
    return F.trim(_col(c), F.lit(_JAVA_TRIM_CHARS))


def java_bool(c: Column | str) -> Column:
    """Boolean text as the tools read it: true only for ``true`` in any case; everything else false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def basename(c: Column | str) -> Column:
    """Part after the last ``/``; the whole text without one, ``''`` when it ends with ``/``."""
    return F.substring_index(_col(c), "/", -1)


# First two non-empty ``.``-separated pieces of a name, and whatever follows them.
_KEY_PIECES = r"(?s)\A\.*([^.]+)\.+([^.]+).*\z"


def key_name(c: Column | str) -> Column:
    """Key-file name: first two non-empty ``.``-separated pieces joined by ``.``; fewer pieces keep the name.

    One regular-expression replacement: a name with fewer than two pieces does not match and is returned
    as it is.
    """
    return F.regexp_replace(_col(c), _KEY_PIECES, "$1.$2")


def hash_is_valid(c: Column | str) -> Column:
    """True when the whole text is 32 hexadecimal characters."""
    return _col(c).rlike(HASH_PATTERN)


def java_double_matches(c: Column | str) -> Column:
    """True when the text is a decimal Java double literal (``inf`` and ``n/a`` are not)."""
    return _col(c).rlike(JAVA_DOUBLE_PATTERN)


def java_double(c: Column | str, unreadable: float | None = 0.0) -> Column:
    """Parse text as a Java double; text that is no Java double gives ``unreadable``; null stays null."""
    text = _col(c)
    core = F.regexp_replace(java_trim(text), r"[fFdD]$", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(java_double_matches(text), core.try_cast("double"))
        .otherwise(F.lit(unreadable).cast("double"))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
