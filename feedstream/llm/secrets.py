"""Secrets in texts, also under layers of encoding.

Every text is searched as it stands.  Then a worklist unwraps what it holds: URL and
Unicode escapes are resolved in place, base64 stretches are decoded, and what was
compressed is unpacked.  Each result is searched and unwrapped in turn until nothing
new appears.  Findings are reported where they lie in the original text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate, islice
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedstream.llm.tokens import texts_at_a_time

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "packed")

#: An escape sign that was escaped again and again is resolved in one step, so that the
#: number of layers doesn't grow with the text.
URL_SIGNS, UNICODE_SIGNS = re.compile(r"%25(?:25)+"), re.compile(r"\\(?:u005[cC]|x5[cC]){2,}")
URL_ESCAPES = re.compile(rf"(?:{URL_SIGNS.pattern}|%[0-9A-Fa-f]{{2}})+")
UNICODE_ESCAPES = re.compile(rf"(?:{UNICODE_SIGNS.pattern}|\\u[0-9A-Fa-f]{{4}}|\\x[0-9A-Fa-f]{{2}})+")
#: Also over several lines, as mail and key files wrap it.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
#: An archive that unpacks to more is itself reported, as "packed", and searched in
#: parts of this size.  A part begins with all of an encoded stretch that the last one cut;
#: only a stretch that is longer than this itself is searched in pieces.
MAX_UNPACKED = 1 << 26
#: What may be one encoded stretch, also over lines.
UNBROKEN = re.compile(rb"[!-~]+(?:[ \t]*\r?\n[ \t]*[!-~]+)*[ \t\r\n]*")
PIECE = 1 << 16
ARCHIVES = (
    (b"\x1f\x8b", "gzip", lambda: zlib.decompressobj(31)),
    (b"\x78", "zlib", zlib.decompressobj),
    (b"BZh", "bzip2", bz2.BZ2Decompressor),
    (b"\xfd7zXZ", "xz", lzma.LZMADecompressor),
)
MAGIC = tuple(magic for magic, _, _ in ARCHIVES)


def _written(escape: str) -> re.Pattern:
    """How archives begin if their bytes are written as they are or with an escape."""
    heads = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda", b"BZh", b"\xfd7zXZ")
    plain = {b: f"|{re.escape(chr(b))}" if 32 < b < 127 else "" for head in heads for b in head}
    return re.compile("|".join("".join(f"(?:{escape}(?i:{b:02x}){plain[b]})" for b in head) for head in heads))


URL_ARCHIVES, URL_BYTE = _written("%"), re.compile(r"%([0-9A-Fa-f]{2})|[!-~]")
X_ARCHIVES, X_BYTE = _written(r"\\x"), re.compile(r"""\\x([0-9A-Fa-f]{2})|\\[abfnrtv0\\'"]|[ -~]""")
SHORT_ESCAPES = {"\\a": "\a", "\\b": "\b", "\\f": "\f", "\\n": "\n", "\\r": "\r", "\\t": "\t", "\\v": "\v", "\\0": "\0"}

Finding = tuple[str, int, int, str]


@dataclass
class Layer:
    """A text and where its characters come from.  ``cuts`` are places in it from
    which on they come from ``origins``: one to one, or all from one stretch."""

    text: str
    path: str = ""
    parent: Layer | None = None
    cuts: list[int] = field(default_factory=list)
    origins: list[tuple[int, int | None]] = field(default_factory=list)

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the outermost text that holds this one."""
        layer = self
        while layer.parent is not None:
            a, b = bisect_right(layer.cuts, start) - 1, bisect_right(layer.cuts, end - 1) - 1
            (first, whole), (last, until) = layer.origins[a], layer.origins[b]
            start = first if whole is not None else first + start - layer.cuts[a]
            end = until if until is not None else last + end - layer.cuts[b]
            layer = layer.parent
        return start, end


def search(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets in a text as it stands."""
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        yield from (("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS_KEY.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def _escapes(layer: Layer, pattern: re.Pattern, name: str, decode) -> Iterator[Layer]:
    """The text with its escapes resolved."""
    parts, cuts, origins, at, size = [], [], [], 0, 0
    for found in pattern.finditer(layer.text):
        plain = decode(found[0])
        if not plain:
            continue
        for part, origin in ((layer.text[at : found.start()], (at, None)), (plain, found.span())):
            if part:
                parts.append(part)
                cuts.append(size)
                origins.append(origin)
                size += len(part)
        at = found.end()
    if parts:
        yield Layer("".join([*parts, layer.text[at:]]), f"{layer.path}/{name}", layer, [*cuts, size], [*origins, (at, None)])


def _url(escapes: str) -> str:
    return unquote_to_bytes(URL_SIGNS.sub("%25", escapes)).decode("utf-8", "replace")


def _unicode(escapes: str) -> str:
    units = re.findall(r"[ux]([0-9A-Fa-f]+)", UNICODE_SIGNS.sub(r"\\x5c", escapes))
    return b"".join(int(u, 16).to_bytes(2, "big") for u in units).decode("utf-16-be", "replace")


def _unpacked(chunks: Iterator[bytes], opener: Callable, used: list[int]) -> Iterator[bytes]:
    """The content of an archive and of those that follow it directly, in pieces.
    ``used`` gets the number of bytes up to the end of each."""
    fed, rest = 0, b""
    while True:
        unpacker = opener()
        while not unpacker.eof:
            more = getattr(unpacker, "unconsumed_tail", b"")
            if not more and getattr(unpacker, "needs_input", True):
                more, rest = rest or next(chunks, b""), b""
                fed += len(more)
            try:
                piece = unpacker.decompress(more, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            if piece:
                yield piece
            elif not more and not unpacker.eof:
                used.append(fed)
                return
        fed -= len(unpacker.unused_data)
        used.append(fed)
        rest = unpacker.unused_data or next(chunks, b"")


def _unbroken_end(data: bytearray) -> int:
    """The length of the stretch that ``data`` ends in."""
    last = None
    for last in UNBROKEN.finditer(data):
        pass
    return last.end() - last.start() if last and last.end() == len(data) else 0


def _archive(
    layer: Layer, source: Callable[[], Iterator[bytes]], place: Callable[[int], tuple[int, int]], path: str, heads: tuple = ()
) -> Iterator[Layer | Finding]:
    """The content of the archive that ``source`` gives, if it is one, and of archives in
    it.  ``place`` says where so many of its bytes lie in the text."""
    head = next(source(), b"")
    # An archive can hold itself.
    if head in heads:
        return
    for magic, name, opener in ARCHIVES:
        if not head.startswith(magic):
            continue
        used: list[int] = []
        size = sum(map(len, _unpacked(source(), opener, used)))
        if not size:
            continue
        span, inner = place(used[-1] if used else len(head)), f"{path}/{name}"
        if size > MAX_UNPACKED:
            yield "packed", *layer.original(*span), inner

        def content(opener=opener) -> Iterator[bytes]:
            return _unpacked(source(), opener, [])

        held, enough = bytearray(), MAX_UNPACKED
        for piece in content():
            held += piece
            if len(held) > enough:
                yield Layer(held.decode("utf-8", "replace"), inner, layer, [0], [span])
                # What lies across the edge is whole in the next part.
                del held[: -max(MAX_UNPACKED // 16, min(MAX_UNPACKED, _unbroken_end(held)))]
                enough = len(held) + MAX_UNPACKED
        yield Layer(held.decode("utf-8", "replace"), inner, layer, [0], [span])
        yield from _archive(layer, content, lambda _, span=span: span, inner, (*heads, head))


def _escaped_archives(layer: Layer, starts: re.Pattern, byte: re.Pattern, name: str) -> Iterator[Layer | Finding]:
    """The content of archives whose bytes are written with escapes."""
    for found in starts.finditer(layer.text):

        def written(start=found.start()) -> Iterator[re.Match]:
            while m := byte.match(layer.text, start):
                yield m
                start = m.end()

        def source(written=written) -> Iterator[bytes]:
            values = (int(m[1], 16) if m[1] else ord(SHORT_ESCAPES.get(m[0], m[0][-1])) for m in written())
            while chunk := bytes(islice(values, 1 << 12)):
                yield chunk

        def place(n: int, start=found.start(), written=written) -> tuple[int, int]:
            return start, next(islice(written(), n - 1, None)).end()

        yield from _archive(layer, source, place, f"{layer.path}/{name}")


def _decoded(layer: Layer, data: bytes, ends: list[int], lines: list[tuple[int, int]]) -> Layer:
    """``data`` as text, each part of it from the line that it was decoded from.  What
    isn't UTF-8 is replaced, so it hides nothing around it."""
    decoder, parts, cuts, at, size = getincrementaldecoder("utf-8")("replace"), [], [], 0, 0
    for end in ends:
        parts.append(decoder.decode(data[at:end], end == ends[-1]))
        cuts.append(size)
        size += len(parts[-1])
        at = end
    return Layer("".join(parts), f"{layer.path}/base64", layer, cuts, list(lines))


def _base64(layer: Layer) -> Iterator[Layer | Finding]:
    """What each base64 stretch holds, and the content of archives in it."""
    for found in BASE64.finditer(layer.text):
        lines = [m.span() for m in BASE64_LINE.finditer(layer.text, *found.span())]
        coded = [layer.text[a:b].rstrip("=").replace("-", "+").replace("_", "/") for a, b in lines]
        starts, whole = [0, *accumulate(map(len, coded))], "".join(coded)
        # Lines before the first one of the code may shift it.  Four characters are
        # decoded at a time, so there are four ways to read a stretch.
        for shift in {start % 4: i for i, start in reversed(list(enumerate(starts[:-1])))}.values():
            first = starts[shift]
            part = whole[first : len(whole) - ((len(whole) - first) % 4 == 1)]
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            ends = [min(len(data), (end - first) * 3 // 4) for end in starts[shift + 1 :]]
            for i in range(shift, len(lines)):
                at = (starts[i] - first) // 4 * 3
                if (starts[i] - first) % 4 or not data.startswith(MAGIC, at):
                    continue

                def source(data=data, at=at) -> Iterator[bytes]:
                    return (data[k : k + PIECE] for k in range(at, len(data), PIECE))

                def place(n: int, i=i, at=at, ends=ends, shift=shift, lines=lines) -> tuple[int, int]:
                    return lines[i][0], lines[shift + min(bisect_left(ends, at + n), len(ends) - 1)][1]

                yield from _archive(layer, source, place, f"{layer.path}/base64")
            yield _decoded(layer, data, ends, lines[shift:])


def _inner(layer: Layer) -> Iterator[Layer | Finding]:
    """All that a layer holds under one more encoding."""
    yield from _base64(layer)
    if "%" in layer.text:
        yield from _escapes(layer, URL_ESCAPES, "url", _url)
        yield from _escaped_archives(layer, URL_ARCHIVES, URL_BYTE, "url")
    if "\\" in layer.text:
        yield from _escapes(layer, UNICODE_ESCAPES, "unicode", _unicode)
        yield from _escaped_archives(layer, X_ARCHIVES, X_BYTE, "unicode")


def find_secrets(text: str) -> list[Finding]:
    """Kind, start, end (exclusive) and path of encodings of each secret, in order of
    the start; the path is empty for what can be read as it stands."""
    # The same text may be encoded at several places; only one that comes from the
    # same place again has been searched.
    found, seen, work = {}, set(), [iter([Layer(text)])]
    while work:
        x = next(work[-1], None)
        if x is None:
            work.pop()
        elif isinstance(x, tuple):
            found.setdefault(x[:3], x[3])
        elif x.text:
            digest = blake2b(x.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            if (come_from := (digest, *x.original(0, len(x.text)))) not in seen:
                seen.add(come_from)
                for kind, start, end in search(x.text):
                    found.setdefault((kind, *x.original(start, end)), x.path)
                work.append(_inner(x))
    return sorted(((*place, path) for place, path in found.items()), key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


SPANS = ArrayType(
    StructType([StructField(n, LongType() if n in ("start", "end") else StringType()) for n in ("kind", "start", "end", "path")])
)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc``, a struct of its columns, with ``spans``: the secrets in its
    ``text``, as ``find_secrets`` lists them.  A null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "start", "end", "path"]
        kind = pa.list_(pa.struct([(n, pa.int64() if n in ("start", "end") else pa.string()) for n in names]))
        for batch in texts_at_a_time(batches):
            texts = pc.fill_null(batch.column(0).field("text"), "").to_pylist()
            spans = [[dict(zip(names, f, strict=True)) for f in find_secrets(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc", "spans"])

    struct = docs.select(F.struct("*").alias("doc"))
    return struct.mapInArrow(run, StructType([*struct.schema, StructField("spans", SPANS)]))
