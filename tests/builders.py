"""Builders of small archives and PDFs.  All content is made up for the tests."""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib


def tar_bytes(entries, compress: str | None = None) -> bytes:
    """``entries``: (name, kind, data) with kind file, dir, symlink or hardlink."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w", format=tarfile.GNU_FORMAT) as tar:
        for name, kind, data in entries:
            info = tarfile.TarInfo(name)
            if kind == "file":
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
            elif kind == "dir":
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif kind == "symlink":
                info.type = tarfile.SYMTYPE
                info.linkname = data.decode()
                tar.addfile(info)
            elif kind == "hardlink":
                info.type = tarfile.LNKTYPE
                info.linkname = data.decode()
                tar.addfile(info)
    raw = buf.getvalue()
    if compress == "gzip":
        return gzip.compress(raw)
    return raw


def pdf_bytes(pages: list[list[str]], *, compress: bool = False, literal: bool = False,
              tj_array: bool = False) -> bytes:
    """A minimal PDF: one text-showing operator per line of each page."""
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    kids = []
    next_id = 3
    for lines in pages:
        page_id, content_id = next_id, next_id + 1
        next_id += 2
        kids.append(page_id)
        ops = [b"BT /F1 10 Tf 12 TL 72 740 Td"]
        for line in lines:
            raw = line.encode("latin-1")
            if literal:
                s = b"(" + raw.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)") + b")"
            else:
                s = b"<" + raw.hex().upper().encode() + b">"
            ops.append(b"[" + s + b" -120 ()] TJ T*" if tj_array else s + b" Tj T*")
        ops.append(b"ET")
        stream = b"\n".join(ops)
        extra = b""
        if compress:
            stream = zlib.compress(stream)
            extra = b" /Filter /FlateDecode"
        objects[page_id] = (b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % content_id)
        objects[content_id] = (b"<< /Length %d%s >>\nstream\n" % (len(stream), extra)) + stream + b"\nendstream"
    objects[2] = (b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % k for k in kids)
                  + b"] /Count %d >>" % len(kids))
    out = bytearray(b"%PDF-1.4\n")
    for num in sorted(objects):
        out += b"%d 0 obj\n" % num + objects[num] + b"\nendobj\n"
    out += b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
    return bytes(out)
