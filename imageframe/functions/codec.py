"""Image decoding for bytes held in a DataFrame column.

Runs inside Arrow-batched Python tasks, one image at a time.  A decoder
returns ``None`` for anything that is not a complete image: empty bytes,
text, AppleDouble sidecars and files cut short all fail the same way, so
callers can treat "does not decode" as a single case.

Formats: PNG (all colour types, bit depths 1-16, the five row filters and
Adam7 interlacing), BMP (1/4/8/24/32-bit uncompressed and bit-field
images) and GIF (first frame).  JPEG is recognised by its signature but not
decoded here: :mod:`imageframe.operators.jpeg` turns it into PNG beforehand.

Decoded pixels are an ``H x W x C`` ``uint8`` array whose channels are grey
(C=1), grey+alpha (C=2), RGB (C=3) or RGBA (C=4); BMP's stored blue-first
order is turned into RGB here.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Leading-byte signatures of the formats the listing holds.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
BMP_SIGNATURE = b"BM"
GIF_SIGNATURE = b"GIF8"
APPLEDOUBLE_SIGNATURE = b"\x00\x05\x16\x07"


def sniff(data: bytes | None) -> str:
    """Format name from the leading bytes; says nothing about completeness."""
    if data is None or len(data) == 0:
        return "empty"
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(JPEG_SIGNATURE):
        return "jpeg"
    if data.startswith(BMP_SIGNATURE):
        return "bmp"
    if data.startswith(GIF_SIGNATURE):
        return "gif"
    if data.startswith(APPLEDOUBLE_SIGNATURE):
        return "appledouble"
    return "other"


def decode(data: bytes | None) -> np.ndarray | None:
    """Pixels of a complete PNG, BMP or GIF image, or ``None``."""
    if not data:
        return None
    try:
        if data.startswith(PNG_SIGNATURE):
            return _decode_png(data)
        if data.startswith(BMP_SIGNATURE):
            return _decode_bmp(data)
        if data.startswith(GIF_SIGNATURE):
            return _decode_gif(data)
    except (ValueError, IndexError, struct.error, zlib.error):
        return None
    return None


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Three channels in R, G, B order: grey replicated, alpha dropped."""
    c = pixels.shape[2]
    if c == 3:
        return pixels
    if c == 4:
        return pixels[:, :, :3]
    return np.repeat(pixels[:, :, :1], 3, axis=2)


# --------------------------------------------------------------------- PNG

_PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PNG_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes: (row start, column start, row step, column step).
_ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


def _decode_png(data: bytes) -> np.ndarray | None:
    pos, n = 8, len(data)
    header = palette = transparency = None
    idat = []
    ended = False
    while pos + 12 <= n:
        length, kind = struct.unpack_from(">I4s", data, pos)
        end = pos + 8 + length
        if end + 4 > n:
            return None
        if zlib.crc32(data[pos + 4 : end]) != struct.unpack_from(">I", data, end)[0]:
            return None
        body = data[pos + 8 : end]
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = body
        elif kind == b"tRNS":
            transparency = body
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end + 4
    if not ended or header is None or not idat:
        return None
    width, height, depth, colour, compression, filtering, interlace = header
    if width == 0 or height == 0 or compression != 0 or filtering != 0 or interlace > 1:
        return None
    if colour not in _PNG_SAMPLES or depth not in _PNG_DEPTHS[colour]:
        return None
    if colour == 3 and not palette:
        return None
    inflater = zlib.decompressobj()
    raw = inflater.decompress(b"".join(idat))
    if not inflater.eof:
        return None
    samples_per_pixel = _PNG_SAMPLES[colour]
    if interlace == 0:
        samples, used = _png_pass(raw, 0, width, height, samples_per_pixel, depth)
        if samples is None:
            return None
    else:
        samples = np.zeros((height, width, samples_per_pixel), np.uint16 if depth == 16 else np.uint8)
        offset = 0
        for y0, x0, dy, dx in _ADAM7:
            pw = (width - x0 + dx - 1) // dx
            ph = (height - y0 + dy - 1) // dy
            if pw == 0 or ph == 0:
                continue
            part, used = _png_pass(raw, offset, pw, ph, samples_per_pixel, depth)
            if part is None:
                return None
            samples[y0::dy, x0::dx] = part
            offset += used
    return _png_to_pixels(samples, colour, depth, palette, transparency)


def _png_pass(raw, offset, width, height, spp, depth):
    """Unfilter one (sub)image; returns samples H x W x spp and bytes used."""
    row_bytes = (width * spp * depth + 7) // 8
    stride = row_bytes + 1
    if len(raw) < offset + stride * height:
        return None, 0
    rows = np.frombuffer(raw, np.uint8, stride * height, offset).reshape(height, stride)
    filters = rows[:, 0]
    if (filters > 4).any():
        return None, 0
    data = rows[:, 1:]
    if not filters.any():
        unfiltered = data
    else:
        bpp = max(1, spp * depth // 8)
        unfiltered = _unfilter(data, filters, bpp)
    if depth == 8:
        samples = unfiltered.reshape(height, width, spp)
    elif depth == 16:
        samples = unfiltered.reshape(height, width * spp, 2)
        samples = (samples[:, :, 0].astype(np.uint16) << 8 | samples[:, :, 1]).reshape(height, width, spp)
    else:
        bits = np.unpackbits(unfiltered, axis=1).reshape(height, row_bytes * 8 // depth, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
        values = (bits * weights).sum(axis=2, dtype=np.uint16).astype(np.uint8)
        samples = values[:, : width * spp].reshape(height, width, spp)
    return samples, stride * height


def _unfilter(data: np.ndarray, filters: np.ndarray, bpp: int) -> np.ndarray:
    height, row_bytes = data.shape
    out = np.empty_like(data)
    prior = np.zeros(row_bytes, np.uint8)
    for y in range(height):
        line = data[y]
        kind = filters[y]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            padded = np.zeros(((row_bytes + bpp - 1) // bpp) * bpp, np.uint8)
            padded[:row_bytes] = line
            cur = np.cumsum(padded.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)[:row_bytes]
        elif kind == 2:
            cur = line + prior
        else:
            cur_list = line.tolist()
            up = prior.tolist()
            for i in range(row_bytes):
                left = cur_list[i - bpp] if i >= bpp else 0
                if kind == 3:
                    cur_list[i] = (cur_list[i] + ((left + up[i]) >> 1)) & 255
                else:
                    upper_left = up[i - bpp] if i >= bpp else 0
                    p = left + up[i] - upper_left
                    pa, pb, pc = abs(p - left), abs(p - up[i]), abs(p - upper_left)
                    pred = left if pa <= pb and pa <= pc else (up[i] if pb <= pc else upper_left)
                    cur_list[i] = (cur_list[i] + pred) & 255
            cur = np.array(cur_list, np.uint8)
        out[y] = cur
        prior = cur
    return out


def _png_to_pixels(samples, colour, depth, palette, transparency):
    if colour == 3:
        table = np.frombuffer(palette, np.uint8)[: len(palette) // 3 * 3].reshape(-1, 3)
        index = samples[:, :, 0].astype(np.intp)
        if index.max() >= len(table):
            return None
        rgb = table[index]
        if transparency:
            alpha = np.full(len(table), 255, np.uint8)
            given = np.frombuffer(transparency, np.uint8)[: len(table)]
            alpha[: len(given)] = given
            return np.concatenate([rgb, alpha[index][:, :, None]], axis=2)
        return np.ascontiguousarray(rgb)
    if depth == 16:
        return (samples >> 8).astype(np.uint8)
    if depth < 8:
        # Grey at 1, 2 or 4 bits is scaled to the full 8-bit range.
        return (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    return np.ascontiguousarray(samples)


# --------------------------------------------------------------------- BMP


def _decode_bmp(data: bytes) -> np.ndarray | None:
    if len(data) < 26:
        return None
    pixel_offset, header_size = struct.unpack_from("<II", data, 10)
    if header_size == 12:
        width, height, _, bits = struct.unpack_from("<HhHH", data, 18)
        compression = 0
        palette_entry = 3
    elif header_size >= 40 and len(data) >= 14 + 40:
        width, height, _, bits, compression = struct.unpack_from("<iiHHI", data, 18)
        palette_entry = 4
    else:
        return None
    if width <= 0 or height == 0 or compression not in (0, 3):
        return None
    top_down = height < 0
    height = abs(height)
    row_bytes = ((bits * width + 31) // 32) * 4
    if pixel_offset + row_bytes * height > len(data):
        return None
    rows = np.frombuffer(data, np.uint8, row_bytes * height, pixel_offset).reshape(height, row_bytes)
    if bits == 24:
        pixels = rows[:, : width * 3].reshape(height, width, 3)[:, :, ::-1]
    elif bits == 32:
        bgra = rows[:, : width * 4].reshape(height, width, 4)
        alpha_mask = 0
        if compression == 3 and header_size >= 56:
            alpha_mask = struct.unpack_from("<I", data, 14 + 52)[0]
        if compression == 3 and header_size >= 52:
            masks = struct.unpack_from("<III", data, 14 + 40)
            if masks != (0x00FF0000, 0x0000FF00, 0x000000FF):
                return None
        pixels = bgra[:, :, [2, 1, 0, 3]] if alpha_mask else bgra[:, :, [2, 1, 0]]
    elif bits in (1, 4, 8) and compression == 0:
        colours = struct.unpack_from("<I", data, 14 + 32)[0] if header_size >= 40 else 0
        colours = colours or (1 << bits)
        start = 14 + header_size
        if start + colours * palette_entry > pixel_offset:
            return None
        table = np.frombuffer(data, np.uint8, colours * palette_entry, start).reshape(colours, palette_entry)
        table = table[:, [2, 1, 0]]
        if bits == 8:
            index = rows[:, :width].astype(np.intp)
        else:
            per_byte = 8 // bits
            bits_arr = np.unpackbits(rows, axis=1).reshape(height, row_bytes * per_byte, bits)
            weights = (1 << np.arange(bits - 1, -1, -1)).astype(np.uint8)
            index = (bits_arr * weights).sum(axis=2)[:, :width].astype(np.intp)
        if index.max() >= colours:
            return None
        pixels = table[index]
    else:
        return None
    if not top_down:
        pixels = pixels[::-1]
    return np.ascontiguousarray(pixels)


# --------------------------------------------------------------------- GIF


def _decode_gif(data: bytes) -> np.ndarray | None:
    if len(data) < 13:
        return None
    width, height, flags = struct.unpack_from("<HHB", data, 6)
    pos = 13
    global_table = None
    if flags & 0x80:
        size = 3 << ((flags & 7) + 1)
        global_table = np.frombuffer(data, np.uint8, size, pos).reshape(-1, 3)
        pos += size
    transparent = None
    while pos < len(data):
        marker = data[pos]
        if marker == 0x21:  # extension block
            label = data[pos + 1]
            pos += 2
            if label == 0xF9 and data[pos] >= 4 and data[pos + 1] & 1:
                transparent = data[pos + 4]
            while True:
                size = data[pos]
                pos += 1 + size
                if size == 0:
                    break
        elif marker == 0x2C:  # image descriptor
            left, top, w, h, iflags = struct.unpack_from("<HHHHB", data, pos + 1)
            pos += 10
            table = global_table
            if iflags & 0x80:
                size = 3 << ((iflags & 7) + 1)
                table = np.frombuffer(data, np.uint8, size, pos).reshape(-1, 3)
                pos += size
            if table is None or w == 0 or h == 0:
                return None
            min_code = data[pos]
            pos += 1
            chunks = []
            while True:
                size = data[pos]
                chunks.append(data[pos + 1 : pos + 1 + size])
                pos += 1 + size
                if size == 0:
                    break
            if pos > len(data):
                return None
            index = _lzw(b"".join(chunks), min_code, w * h)
            if index is None:
                return None
            frame = np.frombuffer(index, np.uint8).reshape(h, w)
            if iflags & 0x40:
                order = [*range(0, h, 8), *range(4, h, 8), *range(2, h, 4), *range(1, h, 2)]
                deinterlaced = np.empty_like(frame)
                deinterlaced[order] = frame
                frame = deinterlaced
            if frame.max() >= len(table):
                return None
            canvas_index = np.zeros((height, width), np.intp)
            if transparent is not None:
                canvas_index[:] = transparent
            canvas_index[top : top + h, left : left + w] = frame[: max(0, height - top), : max(0, width - left)]
            rgb = table[np.minimum(canvas_index, len(table) - 1)]
            if transparent is not None:
                alpha = np.where(canvas_index == transparent, 0, 255).astype(np.uint8)
                return np.concatenate([rgb, alpha[:, :, None]], axis=2)
            return np.ascontiguousarray(rgb)
        else:
            return None
    return None


def _lzw(stream: bytes, min_code: int, count: int) -> bytes | None:
    if not 2 <= min_code <= 11:
        return None
    clear, stop = 1 << min_code, (1 << min_code) + 1
    size = min_code + 1
    table = [bytes([i]) for i in range(clear)] + [b"", b""]
    out = bytearray()
    previous = None
    bits = int.from_bytes(stream, "little")
    total = len(stream) * 8
    at = 0
    while at + size <= total and len(out) < count:
        code = (bits >> at) & ((1 << size) - 1)
        at += size
        if code == clear:
            size = min_code + 1
            table = table[: clear + 2]
            previous = None
            continue
        if code == stop:
            break
        if code < len(table):
            entry = table[code]
            if previous is not None:
                table.append(previous + entry[:1])
        elif previous is not None and code == len(table):
            entry = previous + previous[:1]
            table.append(entry)
        else:
            return None
        out += entry
        previous = entry
        if len(table) == (1 << size) and size < 12:
            size += 1
    if len(out) < count:
        return None
    return bytes(out[:count])
