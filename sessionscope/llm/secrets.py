"""Secrets in texts, also inside encoded layers.

A worklist starts with the text.  Each layer is scanned for secrets.  Then its
URL and Unicode escapes are resolved in place, nested ones from the inside out,
which gives a further layer, and so does each token of base64 or compressed data,
until nothing new comes up.  A layer that was seen before is not decoded again,
so encodings that lead back to themselves end.  Every stretch of a layer knows
which span of the text it came from, so a secret found four layers down is
reported where it stands.

Time grows with the length of a text and of what it decompresses to, whatever
the depth of its escapes.  Decompressed data is looked at in pieces that end at a
line end or zero byte, as no secret goes across one, so it is never held whole.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_NAMES = re.sub("[a-z]", lambda c: f"[{c[0]}{c[0].upper()}]", "password|passwd|secret|token|api_?key")
_ASSIGN = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ESCAPED = re.compile(r"(?:%|\\x)([0-9A-Fa-f]{2})|(?:\\u([0-9A-Fa-f]{4})|&#x([0-9A-Fa-f]{1,6});)|&#([0-9]{1,7});")
_BEGUN = re.compile(r"%[0-9A-Fa-f]?|\\(?:x[0-9A-Fa-f]?|u[0-9A-Fa-f]{0,3})?|&(?:#(?:x[0-9A-Fa-f]{0,6}|[0-9]{0,7}))?")
_OPENING = re.compile(r"[%\\&]")  # escapes begin with these and hold none of them further on
_RAW_BYTES = re.compile("[\udc80-\udcff]+")
_READABLE = re.compile(rb"[\x20-\x7e]{14}")  # the shortest secret, "token=" and 8 characters; encoded ones are longer
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

PIECE_BYTES = 1 << 20

Place = Callable[[int, int], tuple[int, int]]  # from a span of a layer to that of the text
Layer = tuple[str, Place]


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 8:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _character(escape: re.Match) -> str:
    """What an escape stands for; bytes from 128 on, which are parts of a character, as lone surrogates."""
    if escape[1]:
        return bytes([int(escape[1], 16)]).decode("ascii", "surrogateescape")
    code = int(escape[4]) if escape[4] else int(escape[2] or escape[3], 16)
    return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else "\ufffd"


def _unescaped(layer: str, place: Place) -> Layer:
    """The layer with its escapes resolved until none is left.

    An escape is resolved as soon as its last character is there, and what it
    stands for may in turn end the one before it, so each character is taken up once.
    """
    pieces: list[tuple[str, int, int]] = []  # plain stretches and single characters, with their spans
    opened: list[int] = []  # pieces that may begin an escape, each inside the one before
    at = 0
    while at < len(layer):
        if not opened:
            following = _OPENING.search(layer, at)
            stop = following.start() if following else len(layer)
            if stop > at:
                pieces.append((layer[at:stop], at, stop))
                at = stop
                continue
        character, start, at = layer[at], at, at + 1
        while character:
            if _OPENING.match(character):
                opened.append(len(pieces))
            pieces.append((character, start, at))
            character = ""
            if opened:
                begun = "".join(piece[0] for piece in pieces[opened[-1] :])
                if escape := _ESCAPED.fullmatch(begun):
                    character, start = _character(escape), pieces[opened[-1]][1]
                    del pieces[opened.pop() :]
                elif not _BEGUN.fullmatch(begun):
                    opened.clear()
    return _joined_bytes(pieces, place)


def _joined_bytes(pieces: list[tuple[str, int, int]], place: Place) -> Layer:
    """The text of the pieces; bytes that form one character share its span, others become U+FFFD."""
    text = "".join(piece[0] for piece in pieces)
    if _RAW_BYTES.search(text):
        joined, i = [], 0
        while i < len(pieces):
            last = i
            while last < len(pieces) and _RAW_BYTES.fullmatch(pieces[last][0]):
                last += 1
            if last == i:
                joined.append(pieces[i])
                i += 1
                continue
            raw = "".join(piece[0] for piece in pieces[i:last]).encode(errors="surrogateescape")
            for c in raw.decode(errors="surrogateescape"):
                n = len(c.encode(errors="surrogateescape"))
                joined.append(("\ufffd" if _RAW_BYTES.match(c) else c, pieces[i][1], pieces[i + n - 1][2]))
                i += n
        pieces, text = joined, "".join(piece[0] for piece in joined)
    offsets = [0]
    for piece in pieces:
        offsets.append(offsets[-1] + len(piece[0]))

    def inner(a: int, b: int) -> tuple[int, int]:
        first, last = bisect_right(offsets, a) - 1, bisect_right(offsets, b - 1) - 1
        end = pieces[last][2] if b == offsets[last + 1] else pieces[last][1] + b - offsets[last]
        return place(pieces[first][1] + a - offsets[first], end)

    return text, inner


def _unpacked(token: str) -> Iterator[str]:
    """Texts in a base64 token: its bytes and, if they are gzip or zlib data, what they decompress to.

    Those into which no secret fits are left out.
    """
    body = token.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]  # a single last character holds no byte
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    packed = data[:2] == b"\x1f\x8b" or data[:1] == b"\x78"  # plain text can begin like compressed data
    for piece in chain([data], _inflated(data) if packed else ()):
        if _READABLE.search(piece):
            yield piece.decode(errors="replace")


def _inflated(data: bytes) -> Iterator[bytes]:
    """What can be decompressed before the data ends or breaks off, in pieces of whole lines."""
    stream, found, searched = zlib.decompressobj(47), bytearray(), 0
    try:
        for i in range(0, len(data), 64):
            found += stream.decompress(data[i : i + 64])
            if len(found) - searched >= PIECE_BYTES:
                end = max(found.rfind(b"\n", searched), found.rfind(b"\0", searched)) + 1
                if end:
                    yield bytes(found[:end])
                    del found[:end]
                searched = len(found)
    except zlib.error:
        pass
    yield bytes(found)


def _inner_layers(layer: str, place: Place) -> Iterator[Layer]:
    if _ESCAPED.search(layer):
        yield _unescaped(layer, place)
    for token in _BASE64.finditer(layer):
        span = place(*token.span())
        for text in _unpacked(token[0]):
            yield text, lambda a, b, span=span: span


def hidden(text: str) -> list[tuple[str, int, int]]:
    """Secrets found only after decoding, at the spans of the text that encode them."""
    found, seen = set(), set()
    work = [_inner_layers(text, lambda a, b: (a, b))]
    while work:
        layer, place = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        # By digest, so that layers needn't be kept.
        key = blake2b(layer.encode(), digest_size=16).digest(), place(0, 1)[0] if layer else 0
        if key not in seen:
            seen.add(key)
            found.update((kind, *place(a, b)) for kind, a, b in scan(layer))
            work.append(_inner_layers(layer, place))
    return sorted(found.difference(scan(text))) if found else []


def secret_spans(text: Column) -> Column:
    """Spans of secrets as array<struct<kind, start, end, decoded>>, in order of start, then kind.

    ``decoded`` marks spans that only decoding reveals.  Offsets count
    characters; ``end`` is exclusive.  Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,decoded:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            openly = list(scan(text))
            found = [(*span, False) for span in openly] + [(*span, True) for span in set(hidden(text)).difference(openly)]
            found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            rows.append([dict(zip(("kind", "start", "end", "decoded"), span)) for span in found])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("decoded", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return spans(text)
