"""Small image and archive builders for tests (all content is made up for the tests)."""

from __future__ import annotations

import io
import struct
import tarfile
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_row(kind: int, row: bytes, prior: bytes, bpp: int) -> bytes:
    out = bytearray()
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prior[i]
        c = prior[i - bpp] if i >= bpp else 0
        pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
        out.append((x - pred) & 255)
    return bytes(out)


def png(pixels: np.ndarray, filters=(0,), palette: np.ndarray | None = None) -> bytes:
    """PNG bytes for an H x W x C uint8 array (C = 1, 2, 3 or 4), cycling through ``filters`` per row."""
    h, w = pixels.shape[:2]
    if palette is not None:
        colour, channels = 3, 1
    else:
        channels = pixels.shape[2]
        colour = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    raw = bytearray()
    prior = bytes(w * channels)
    for y in range(h):
        row = pixels[y].astype(np.uint8).tobytes()
        kind = filters[y % len(filters)]
        raw.append(kind)
        raw += _filter_row(kind, row, prior, channels)
        prior = row
    data = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
    if palette is not None:
        data += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return data + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")


def bmp24(rgb: np.ndarray, top_down: bool = False) -> bytes:
    """Uncompressed 24-bit BMP (rows stored blue-first, padded to 4 bytes)."""
    h, w, _ = rgb.shape
    row = (w * 3 + 3) // 4 * 4
    body = bytearray()
    rows = range(h) if top_down else range(h - 1, -1, -1)
    for y in rows:
        line = rgb[y, :, ::-1].astype(np.uint8).tobytes()
        body += line + bytes(row - len(line))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + bytes(body)


# A 1 x 1 GIF whose single pixel is the transparent palette entry (white).
ONE_PIXEL_GIF = (
    b"GIF89a\x01\x00\x01\x00\x80\x00\x00\xff\xff\xff\x00\x00\x00!\xf9\x04\x01\x00\x00\x00\x00"
    b",\x00\x00\x00\x00\x01\x00\x01\x00\x00\x02\x02D\x01\x00;"
)


def pattern(h: int, w: int, c: int = 3, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, (h, w, c), dtype=np.uint8)


def tar_bytes(entries, gz: bool = False) -> bytes:
    """Tar archive from (kind, name, payload) entries; kinds: file, dir, symlink, hardlink."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as archive:
        for kind, name, payload in entries:
            info = tarfile.TarInfo(name)
            if kind == "file":
                info.size = len(payload)
                archive.addfile(info, io.BytesIO(payload))
            elif kind == "dir":
                info.type = tarfile.DIRTYPE
                archive.addfile(info)
            elif kind == "symlink":
                info.type, info.linkname = tarfile.SYMTYPE, payload
                archive.addfile(info)
            elif kind == "hardlink":
                info.type, info.linkname = tarfile.LNKTYPE, payload
                archive.addfile(info)
    return buf.getvalue()
