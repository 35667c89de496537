"""Terms of texts: runs of characters between separators, with A-Z counted as a-z."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text whose terms are held at once.
CHUNK_BYTES = 1 << 20


def term_table(digits: bool) -> bytes:
    """Byte table that turns separators into spaces and A-Z into a-z.

    Terms are made of ASCII letters, all characters beyond ASCII and, with ``digits``, 0-9.
    """
    kept = lambda b: b > 127 or chr(b).isalpha() or (digits and chr(b).isdigit())
    return bytes(ord(chr(b).lower()) if b < 128 and kept(b) else b if kept(b) else 0x20 for b in range(256))


def term_chunks(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in order, as UTF-8, in lists that cover a bounded stretch; null has none."""
    data = (text or "").encode().translate(table)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end
