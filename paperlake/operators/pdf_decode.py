"""Per-object PDF text decoders: ``bytes -> list of page texts``.

``text_operator_pages`` reads the page tree and each page's content streams
and returns, per page, the string operand of every text-showing operator
(``Tj``, ``TJ``, ``'`` and ``"``) decoded as Latin-1, each followed by a
newline.  It does no font decoding and no layout analysis, and raises
``PdfError`` for anything it cannot read.
"""

from __future__ import annotations

import re
import zlib


class PdfError(Exception):
    """The object is not a readable PDF."""


WHITESPACE = b" \t\n\r\x0b\x0c\x00"
DELIMITERS = b"()<>[]{}/%"
_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b")
_TRAILER_ROOT = re.compile(rb"/Root\s+(\d+)\s+(\d+)\s+R")


class Ref:
    __slots__ = ("num", "gen")

    def __init__(self, num: int, gen: int):
        self.num, self.gen = num, gen


class Name(str):
    pass


class Stream:
    __slots__ = ("attrs", "data")

    def __init__(self, attrs: dict, data: bytes):
        self.attrs, self.data = attrs, data


class Lexer:
    """Tokens of PDF object and content-stream syntax."""

    def __init__(self, data: bytes, pos: int = 0):
        self.data, self.pos = data, pos

    def skip_space(self) -> None:
        d, n = self.data, len(self.data)
        while self.pos < n:
            c = d[self.pos]
            if c in WHITESPACE:
                self.pos += 1
            elif c == 0x25:  # % comment to end of line
                while self.pos < n and d[self.pos] not in b"\r\n":
                    self.pos += 1
            else:
                break

    def literal_string(self) -> bytes:
        d, n = self.data, len(self.data)
        self.pos += 1
        depth, out = 1, bytearray()
        escapes = {ord("n"): b"\n", ord("r"): b"\r", ord("t"): b"\t", ord("b"): b"\b",
                   ord("f"): b"\f", ord("("): b"(", ord(")"): b")", ord("\\"): b"\\"}
        while self.pos < n:
            c = d[self.pos]
            self.pos += 1
            if c == 0x5C:  # backslash
                if self.pos >= n:
                    break
                e = d[self.pos]
                self.pos += 1
                if e in escapes:
                    out += escapes[e]
                elif 0x30 <= e <= 0x37:
                    digits = bytes([e])
                    while len(digits) < 3 and self.pos < n and 0x30 <= d[self.pos] <= 0x37:
                        digits += bytes([d[self.pos]])
                        self.pos += 1
                    out.append(int(digits, 8) & 0xFF)
                elif e == 0x0D:
                    if self.pos < n and d[self.pos] == 0x0A:
                        self.pos += 1
                elif e != 0x0A:
                    out.append(e)
            elif c == 0x28:
                depth += 1
                out.append(c)
            elif c == 0x29:
                depth -= 1
                if depth == 0:
                    return bytes(out)
                out.append(c)
            else:
                out.append(c)
        raise PdfError("unterminated string")

    def hex_string(self) -> bytes:
        end = self.data.find(b">", self.pos)
        if end < 0:
            raise PdfError("unterminated hex string")
        digits = re.sub(rb"\s", b"", self.data[self.pos + 1:end])
        self.pos = end + 1
        if len(digits) % 2:
            digits += b"0"
        try:
            return bytes.fromhex(digits.decode("ascii"))
        except ValueError as exc:
            raise PdfError("bad hex string") from exc

    def token(self):
        """Next token: bytes (string), Name, int/float, or a keyword str; None at end."""
        self.skip_space()
        d, n = self.data, len(self.data)
        if self.pos >= n:
            return None
        c = d[self.pos]
        if c == 0x28:
            return self.literal_string()
        if c == 0x3C:
            if d[self.pos:self.pos + 2] == b"<<":
                self.pos += 2
                return "<<"
            return self.hex_string()
        if d[self.pos:self.pos + 2] == b">>":
            self.pos += 2
            return ">>"
        if c in b"[]{}":
            self.pos += 1
            return chr(c)
        if c == 0x2F:
            start = self.pos + 1
            self.pos = start
            while self.pos < n and d[self.pos] not in WHITESPACE and d[self.pos] not in DELIMITERS:
                self.pos += 1
            return Name(d[start:self.pos].decode("latin-1"))
        start = self.pos
        while self.pos < n and d[self.pos] not in WHITESPACE and d[self.pos] not in DELIMITERS:
            self.pos += 1
        if self.pos == start:
            self.pos += 1
            raise PdfError(f"unexpected byte {c!r}")
        word = d[start:self.pos].decode("latin-1")
        try:
            return int(word)
        except ValueError:
            pass
        try:
            return float(word)
        except ValueError:
            return word

    def value(self, tok=None):
        """Parse one object value (dictionary, array, reference or scalar)."""
        tok = self.token() if tok is None else tok
        if tok == "<<":
            out = {}
            while True:
                key = self.token()
                if key == ">>":
                    return out
                if not isinstance(key, Name):
                    raise PdfError("bad dictionary key")
                out[str(key)] = self.value()
        if tok == "[":
            out = []
            while True:
                t = self.token()
                if t == "]":
                    return out
                if t is None:
                    raise PdfError("unterminated array")
                out.append(self.value(t))
        if isinstance(tok, int):
            save = self.pos
            t2 = self.token()
            if isinstance(t2, int):
                t3 = self.token()
                if t3 == "R":
                    return Ref(tok, t2)
            self.pos = save
        if tok is None:
            raise PdfError("unexpected end of data")
        return tok


class Document:
    def __init__(self, data: bytes):
        self.data = data
        self.offsets: dict[int, int] = {}
        for m in _OBJ.finditer(data):
            self.offsets[int(m.group(1))] = m.end()
        self.cache: dict[int, object] = {}

    def resolve(self, obj, depth: int = 0):
        while isinstance(obj, Ref):
            if depth > 32:
                raise PdfError("reference loop")
            obj = self.load(obj.num)
            depth += 1
        return obj

    def load(self, num: int):
        if num in self.cache:
            return self.cache[num]
        if num not in self.offsets:
            raise PdfError(f"object {num} is missing")
        lex = Lexer(self.data, self.offsets[num])
        obj = lex.value()
        if isinstance(obj, dict):
            save = lex.pos
            if lex.token() == "stream":
                obj = Stream(obj, self._stream_data(obj, lex.pos))
            else:
                lex.pos = save
        self.cache[num] = obj
        return obj

    def _stream_data(self, attrs: dict, pos: int) -> bytes:
        d = self.data
        if d[pos:pos + 2] == b"\r\n":
            pos += 2
        elif d[pos:pos + 1] in (b"\n", b"\r"):
            pos += 1
        length = attrs.get("Length")
        if isinstance(length, Ref):
            length = self.load(length.num)
        if isinstance(length, int) and 0 <= length and pos + length <= len(d) \
                and d.find(b"endstream", pos + length, pos + length + 32) >= 0:
            return d[pos:pos + length]
        end = d.find(b"endstream", pos)
        if end < 0:
            raise PdfError("stream without endstream")
        return d[pos:end].rstrip(b"\r\n")

    def stream_bytes(self, stream: Stream) -> bytes:
        filters = self.resolve(stream.attrs.get("Filter"))
        filters = [] if filters is None else (filters if isinstance(filters, list) else [filters])
        data = stream.data
        for f in filters:
            f = self.resolve(f)
            if f in ("FlateDecode", "Fl"):
                try:
                    data = zlib.decompress(data)
                except zlib.error as exc:
                    raise PdfError(f"damaged compressed stream: {exc}") from exc
            else:
                raise PdfError(f"unsupported stream filter {f}")
        return data

    def catalog(self) -> dict:
        roots = list(_TRAILER_ROOT.finditer(self.data))
        if roots:
            root = self.resolve(Ref(int(roots[-1].group(1)), 0))
            if isinstance(root, dict):
                return root
        for num in sorted(self.offsets):
            try:
                obj = self.load(num)
            except PdfError:
                continue
            if isinstance(obj, dict) and obj.get("Type") == "Catalog":
                return obj
        raise PdfError("no document catalog")

    def pages(self) -> list[dict]:
        root = self.resolve(self.catalog().get("Pages"))
        if not isinstance(root, dict):
            raise PdfError("no page tree")
        out, seen, stack = [], set(), [root]
        while stack:
            node = stack.pop()
            if id(node) in seen:
                raise PdfError("page tree loop")
            seen.add(id(node))
            kids = node.get("Kids")
            if node.get("Type") == "Pages" or kids is not None:
                kids = self.resolve(kids)
                if not isinstance(kids, list):
                    raise PdfError("bad page tree node")
                children = [self.resolve(k) for k in kids]
                if not all(isinstance(c, dict) for c in children):
                    raise PdfError("bad page tree kid")
                stack.extend(reversed(children))
            else:
                out.append(node)
        return out

    def page_content(self, page: dict) -> bytes:
        contents = self.resolve(page.get("Contents"))
        if contents is None:
            return b""
        parts = contents if isinstance(contents, list) else [contents]
        chunks = []
        for part in parts:
            part = self.resolve(part)
            if not isinstance(part, Stream):
                raise PdfError("page content is not a stream")
            chunks.append(self.stream_bytes(part))
        return b"\n".join(chunks)


TEXT_OPERATORS = {"Tj", "'", '"'}


def shown_strings(content: bytes) -> list[bytes]:
    """String operands of the text-showing operators of a content stream."""
    lex = Lexer(content)
    operands: list = []
    shown: list[bytes] = []
    while True:
        tok = lex.token()
        if tok is None:
            return shown
        if tok == "[":
            operands.append(lex.value("["))
        elif tok == "<<":
            operands.append(lex.value("<<"))
        elif isinstance(tok, (bytes, int, float, Name)):
            operands.append(tok)
        elif tok == "ID":  # inline image data runs to EI
            end = re.compile(rb"\sEI(?=[\s]|$)").search(content, lex.pos)
            lex.pos = end.end() if end else len(content)
            operands = []
        else:
            if tok in TEXT_OPERATORS:
                strings = [o for o in operands if isinstance(o, bytes)]
                if strings:
                    shown.append(strings[-1])
            elif tok == "TJ":
                arrays = [o for o in operands if isinstance(o, list)]
                if arrays:
                    shown.append(b"".join(x for x in arrays[-1] if isinstance(x, bytes)))
            operands = []


def text_operator_pages(data: bytes) -> list[str]:
    """Page texts by the text-showing operators of each page, in page order."""
    if data is None:
        raise PdfError("no content")
    body = bytes(data).lstrip(WHITESPACE)
    if not body.startswith(b"%PDF-"):
        raise PdfError("not a PDF: no %PDF- header")
    if b"%%EOF" not in body:
        raise PdfError("truncated PDF: no %%EOF marker")
    doc = Document(body)
    pages = []
    for page in doc.pages():
        strings = shown_strings(doc.page_content(page))
        pages.append("".join(s.decode("latin-1") + "\n" for s in strings))
    return pages
