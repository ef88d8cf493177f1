"""Binary PGM (``P5``) decoding: a small per-file helper used inside Arrow maps."""

from __future__ import annotations

import numpy as np

# Bytes that separate PGM header tokens.
WHITESPACE = b" \t\n\r\x0b\x0c"


class PgmError(ValueError):
    def __init__(self, kind: str):
        super().__init__(kind)
        self.kind = kind


def parse_header(content: bytes) -> tuple[int, int, int]:
    """Return ``(width, height, pixel_offset)`` of a binary 8-bit PGM.

    Grammar: ``P5``, then width, height and maxval 255 as decimal tokens
    separated by white space, with ``#`` comments running to the end of the
    line; one white-space byte ends the header.  Raises ``PgmError('unreadable')``.
    """
    n = len(content)
    if n < 2 or content[:2] != b"P5":
        raise PgmError("unreadable")
    pos = 2
    tokens = []
    while len(tokens) < 3:
        start_pos = pos
        # skip white space and comments between tokens
        while pos < n:
            b = content[pos]
            if b in WHITESPACE:
                pos += 1
            elif b == 0x23:  # '#'
                while pos < n and content[pos] not in b"\n\r":
                    pos += 1
            else:
                break
        if pos == start_pos or pos >= n:
            # a token must be preceded by a separator, and must exist
            raise PgmError("unreadable")
        digits_start = pos
        while pos < n and 0x30 <= content[pos] <= 0x39:
            pos += 1
        if pos == digits_start:
            raise PgmError("unreadable")
        tokens.append(int(content[digits_start:pos]))
    width, height, maxval = tokens
    if maxval != 255 or width <= 0 or height <= 0:
        raise PgmError("unreadable")
    if pos >= n or content[pos] not in WHITESPACE:
        raise PgmError("unreadable")
    return width, height, pos + 1


def decode(content: bytes | None) -> tuple[np.ndarray | None, str | None]:
    """Decode to a ``uint8`` array of shape (height, width), or give the error kind.

    Error kinds: ``empty`` (no bytes), ``truncated`` (valid header, too few
    pixel bytes) and ``unreadable`` (anything else, including extra bytes).
    """
    if content is None or len(content) == 0:
        return None, "empty"
    try:
        width, height, offset = parse_header(content)
    except PgmError as err:
        return None, err.kind
    have = len(content) - offset
    need = width * height
    if have < need:
        return None, "truncated"
    if have > need:
        return None, "unreadable"
    pixels = np.frombuffer(content, dtype=np.uint8, count=need, offset=offset)
    return pixels.reshape(height, width), None


def encode(pixels: np.ndarray) -> bytes:
    """Encode a 2-D ``uint8`` array as binary PGM."""
    h, w = pixels.shape
    return f"P5\n{w} {h}\n255\n".encode() + np.ascontiguousarray(pixels, dtype=np.uint8).tobytes()
