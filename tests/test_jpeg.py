"""JPEG files in an ordinary session, through decoding, scoring, archives and streams."""

import datetime as dt

import numpy as np
import pytest

from imageframe.operators.images import decodable_rows, decode_summary
from imageframe.operators.scoring import ModelSpec, score_images
from imageframe.plans import archives
from imageframe.streaming import jobs
from images_for_tests import pattern, png, tar_bytes

# Says dog when an image is more blue than red.
BLUE_IS_DOG = {"fc.weight": np.array([[1, 0, 0], [0, 0, 1]], np.float32), "fc.bias": np.zeros(2, np.float32)}


def _jpeg(spark, rgb):
    """JPEG bytes written by the Java runtime; an array without colour axis gives a grey file."""
    jvm = spark.sparkContext._jvm
    grey = rgb.ndim == 2
    h, w = rgb.shape[:2]
    img = jvm.java.awt.image.BufferedImage(w, h, 10 if grey else 1)
    for y in range(h):
        for x in range(w):
            if grey:
                img.getRaster().setSample(x, y, 0, int(rgb[y, x]))
            else:
                r, g, b = (int(v) for v in rgb[y, x])
                img.setRGB(x, y, (r << 16) | (g << 8) | b)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(img, "jpg", out)
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def jpegs(spark):
    red, grey = np.zeros((16, 24, 3), np.uint8), np.full((9, 8), 77, np.uint8)
    red[:, :] = (200, 40, 30)
    return {"red": _jpeg(spark, red), "blue": _jpeg(spark, red[:, :, ::-1]), "grey": _jpeg(spark, grey)}


def test_colour_grey_and_cut_files(spark, jpegs):
    rows = [(1, jpegs["red"]), (2, jpegs["grey"]), (3, jpegs["red"][:-40]), (4, jpegs["red"][:-2]), (5, png(pattern(4, 4))),
            (6, jpegs["red"] + b"\0\0"), (7, b"\xff\xd8\xff\xd9"), (8, None)]
    df = spark.createDataFrame(rows, "file_id long, content binary")
    out = {r["file_id"]: r for r in decode_summary(df).collect()}
    assert [k for k, r in sorted(out.items()) if r["ok"]] == [1, 2, 5, 6]
    assert (out[1]["height"], out[1]["width"], out[1]["channels"]) == (16, 24, 3)
    means = [out[1][k] / (16 * 24) for k in ("r_sum", "g_sum", "b_sum")]
    assert np.allclose(means, (200, 40, 30), atol=4)
    # A flat grey file keeps its exact value.
    assert out[2]["channels"] == 1 and out[2]["r_sum"] == out[2]["b_sum"] == 77 * 72


def test_bytes_behind_the_image_are_ignored(spark, jpegs):
    red = jpegs["red"]
    # Made up: a thumbnail inside the file's header, and trailers like those of phones and motion photos.
    thumbnail = b"\xff\xe1" + (2 + len(jpegs["grey"])).to_bytes(2, "big") + jpegs["grey"]
    framed = red[:2] + thumbnail + red[2:]
    video = b"\0\0\0\x18ftypmp42" + bytes(range(256))
    rows = [(1, red + b"SEFT"), (2, framed + video), (3, red + jpegs["grey"]), (4, framed[:-40]), (5, red[:-40] + video[:50]),
            (6, red[:-2] + jpegs["grey"]), (7, framed[: len(thumbnail) + 2])]
    out = {r["file_id"]: r for r in decode_summary(spark.createDataFrame([(0, red), *rows], "file_id long, content binary")).collect()}
    assert [k for k, r in sorted(out.items()) if r["ok"]] == [0, 1, 2, 3]
    assert len({(out[k]["height"], out[k]["width"], out[k]["r_sum"], out[k]["b_sum"]) for k in range(4)}) == 1


def test_kept_bytes_are_the_original_ones(spark, jpegs):
    df = spark.createDataFrame([(1, jpegs["red"]), (2, b"no image")], "file_id long, content binary")
    assert [(r.file_id, bytes(r.content)) for r in decodable_rows(df).collect()] == [(1, jpegs["red"])]


def test_scores(spark, jpegs):
    df = spark.createDataFrame([(1, jpegs["red"]), (2, jpegs["blue"]), (3, jpegs["blue"][:99])], "file_id long, content binary")
    scored = score_images(df, [ModelSpec("tint", "linear", BLUE_IS_DOG)], keep_undecodable=True)
    assert {r.file_id: r.tint_pred for r in scored.collect()} == {1: 0, 2: 1, 3: None}


def test_archive_members(spark, jpegs, tmp_path):
    data = tar_bytes([("file", "images/cat.1.jpg", jpegs["red"]), ("file", "images/2.jpg", jpegs["grey"][:-5])])
    spark.createDataFrame([(1, "hdfs://x/a.tar", data, len(data))], "archive_id long, path string, content binary, length long").write.parquet(
        f"{tmp_path}/archives.parquet")
    ok = {r.member_name: r.ok for r in archives.decoded_members(spark, str(tmp_path)).collect()}
    assert ok == {"images/cat.1.jpg": True, "images/2.jpg": False}


def test_stream(spark, jpegs, tmp_path):
    seen = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame([(1, "cat.1.jpg", seen, jpegs["red"]), (2, "dog.2.jpg", seen, jpegs["blue"]), (3, "3.jpg", seen, jpegs["blue"][:-9])],
                                 "file_id long, path string, scanned_at timestamp, content binary")
    rows.write.parquet(f"{tmp_path}/in/first")
    landed = jobs.read_landing(spark, f"{tmp_path}/in", rows.schema)
    jobs.classify_images_stream(landed, ModelSpec("tint", "linear", BLUE_IS_DOG), f"{tmp_path}/ck", f"{tmp_path}/out", f"{tmp_path}/bad")
    assert {r.file_id: r.pred for r in jobs.all_rows(spark, f"{tmp_path}/out").collect()} == {1: 0, 2: 1}
    assert [r.file_id for r in jobs.all_rows(spark, f"{tmp_path}/bad").collect()] == [3]
