import numpy as np
import pytest

from imageframe.functions import codec
from images_for_tests import ONE_PIXEL_GIF, bmp24, pattern, png


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_png_round_trip_every_filter_and_colour_type(channels, filters):
    img = pattern(7, 5, channels, seed=channels)
    out = codec.decode(png(img, filters))
    assert out is not None
    assert out.shape == img.shape
    assert np.array_equal(out, img)


def test_png_palette_becomes_rgb():
    table = np.array([[255, 0, 0], [0, 0, 255], [10, 20, 30]], np.uint8)
    index = np.array([[0, 1], [2, 0]], np.uint8)[:, :, None]
    out = codec.decode(png(index, palette=table))
    assert np.array_equal(out, table[index[:, :, 0]])


def test_cut_short_and_junk_do_not_decode():
    good = png(pattern(4, 4))
    assert codec.decode(good[: len(good) - 5]) is None
    assert codec.decode(good[:40]) is None
    assert codec.decode(b"") is None
    assert codec.decode(None) is None
    assert codec.decode(b"<html><body>not an image</body></html>") is None
    assert codec.decode(b"\x00\x05\x16\x07\x00\x02\x00\x00sidecar") is None
    # A JPEG header alone is cut short.
    assert codec.decode(b"\xff\xd8\xff\xe0\x00\x10JFIF\x00") is None


def test_corrupted_crc_is_rejected():
    data = bytearray(png(pattern(3, 3)))
    data[40] ^= 0xFF
    assert codec.decode(bytes(data)) is None


@pytest.mark.parametrize("top_down", [False, True])
def test_bmp_is_returned_as_rgb(top_down):
    img = pattern(5, 3, 3, seed=4)
    out = codec.decode(bmp24(img, top_down))
    assert np.array_equal(out, img)


def test_bmp_cut_short():
    data = bmp24(pattern(5, 5))
    assert codec.decode(data[:-10]) is None


def test_gif_first_frame_with_transparency():
    out = codec.decode(ONE_PIXEL_GIF)
    assert out.shape == (1, 1, 4)
    assert list(out[0, 0]) == [255, 255, 255, 0]


def test_sniff_by_leading_bytes():
    assert codec.sniff(png(pattern(2, 2))) == "png"
    assert codec.sniff(bmp24(pattern(2, 2))) == "bmp"
    assert codec.sniff(ONE_PIXEL_GIF) == "gif"
    assert codec.sniff(b"\xff\xd8\xff\xe0") == "jpeg"
    assert codec.sniff(b"\x00\x05\x16\x07") == "appledouble"
    assert codec.sniff(b"") == "empty"
    assert codec.sniff(b"hello") == "other"


def test_to_rgb_replicates_grey_and_drops_alpha():
    grey = pattern(2, 3, 1)
    assert np.array_equal(codec.to_rgb(grey), np.repeat(grey, 3, axis=2))
    rgba = pattern(2, 3, 4)
    assert np.array_equal(codec.to_rgb(rgba), rgba[:, :, :3])
    rgb = pattern(2, 3, 3)
    assert codec.to_rgb(codec.to_rgb(rgb)) is rgb


def _png_raw(width, height, depth, colour, rows: bytes, palette=None, trns=None, interlace=0):
    import struct
    import zlib

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    data = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace))
    if palette is not None:
        data += chunk(b"PLTE", palette)
    if trns is not None:
        data += chunk(b"tRNS", trns)
    return data + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


def test_interlaced_png():
    img = pattern(11, 13, 3, seed=11)
    raw = b""
    for y0, x0, dy, dx in ADAM7:
        sub = img[y0::dy, x0::dx]
        for row in sub:
            if sub.shape[1]:
                raw += b"\x00" + row.tobytes()
    out = codec.decode(_png_raw(13, 11, 8, 2, raw, interlace=1))
    assert np.array_equal(out, img)


def test_sixteen_bit_png_keeps_the_high_byte():
    img16 = (pattern(3, 4, 3, seed=12).astype(np.uint16) << 8) | 0x7F
    raw = b"".join(b"\x00" + row.astype(">u2").tobytes() for row in img16)
    out = codec.decode(_png_raw(4, 3, 16, 2, raw))
    assert np.array_equal(out, (img16 >> 8).astype(np.uint8))


def test_two_bit_grey_is_scaled_to_eight_bits():
    values = np.array([[0, 1, 2, 3, 3, 2]], np.uint8)
    packed = np.packbits(np.unpackbits(values[:, :, None], axis=2)[:, :, -2:].reshape(1, -1), axis=1)
    out = codec.decode(_png_raw(6, 1, 2, 0, b"\x00" + packed.tobytes()))
    assert list(out[0, :, 0]) == [0, 85, 170, 255, 255, 170]


def test_palette_with_transparency_has_alpha():
    palette = bytes([255, 0, 0, 0, 255, 0])
    out = codec.decode(_png_raw(2, 1, 8, 3, b"\x00\x00\x01", palette=palette, trns=bytes([0])))
    assert out.shape == (1, 2, 4)
    assert list(out[0, 0]) == [255, 0, 0, 0] and list(out[0, 1]) == [0, 255, 0, 255]


def test_palette_index_out_of_range_is_rejected():
    assert codec.decode(_png_raw(1, 1, 8, 3, b"\x00\x05", palette=bytes([1, 2, 3]))) is None


def _bmp(width, height, bits, pixel_rows: bytes, palette: bytes = b"", colours: int = 0):
    import struct

    offset = 54 + len(palette)
    header = struct.pack("<2sIHHI", b"BM", offset + len(pixel_rows), 0, 0, offset)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, bits, 0, len(pixel_rows), 2835, 2835, colours, 0)
    return header + info + palette + pixel_rows


def test_eight_bit_palette_bmp_bottom_up():
    # Palette entries are blue, green, red, reserved.
    palette = bytes([0, 0, 255, 0, 255, 0, 0, 0])
    rows = bytes([1, 0, 0, 0]) + bytes([0, 1, 0, 0])  # stored bottom row first, padded to 4 bytes
    out = codec.decode(_bmp(2, 2, 8, rows, palette, colours=2))
    assert out[0, 0].tolist() == [255, 0, 0] and out[0, 1].tolist() == [0, 0, 255]
    assert out[1, 0].tolist() == [0, 0, 255] and out[1, 1].tolist() == [255, 0, 0]


def test_thirty_two_bit_bmp_without_alpha_mask_is_rgb():
    rows = bytes([10, 20, 30, 255, 40, 50, 60, 255])
    out = codec.decode(_bmp(2, 1, 32, rows))
    assert out.shape == (1, 2, 3) and out[0].tolist() == [[30, 20, 10], [60, 50, 40]]
