"""Cutting long texts for work in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes in a piece; a longer word stays whole.
PIECE = 4 << 20


def text_pieces(text: bytes | None, table: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text after ``bytes.translate(table)``, cut at spaces into pieces of up to ``size`` bytes; none for NULL."""
    data = (text or b"").translate(table)
    start = 0
    while len(data) - start > size:
        cut = data.rfind(b" ", start, start + size)
        if cut < 0:
            cut = data.find(b" ", start + size)
        if cut < 0:
            break
        yield data[start:cut]
        start = cut + 1
    if start < len(data):
        yield data[start:]
