import gzip
import hashlib

import numpy as np
import pytest

from images_for_tests import ONE_PIXEL_GIF, pattern, png, tar_bytes
from imageframe.plans.repack import assign_tars, repack
from imageframe.sources.archives import gunzip_prefix

LIMIT = 4000


def _entries(seed, n):
    """Made-up images of several sizes among other files."""
    rng = np.random.default_rng(seed)
    made = [("dir", "photos", None)]
    for i in range(n):
        made.append(("file", f"photos/{i}/é {i}.png", png(pattern(*rng.integers(2, 30, 2), seed=i))))
        made.append(("file", f"photos/{i}.txt", b"no image"))
    return [*made, ("file", "last.gif", ONE_PIXEL_GIF), ("file", "cut.png", made[1][2][:-9])]


def _images(entries):
    files = [(name, data) for kind, name, data in entries if kind == "file"]
    return {(i, name.split("/")[-1], hashlib.md5(data).hexdigest()) for i, (name, data) in enumerate(files) if name.endswith(("png", "gif")) and name != "cut.png"}


def test_every_image_lands_in_one_tar_of_bounded_size(spark, tmp_path):
    whole, other = _entries(1, 12), _entries(2, 9)
    cut = tar_bytes(other)
    stop = cut.index(b"photos/5.txt")  # the header that follows the sixth image
    rows = [(1, "a.tar", tar_bytes(whole)), (2, "b.tgz", tar_bytes(whole, gz=True)), (3, "cut.tar", cut[: stop + 100]),
            (4, "cut.tgz", gzip.compress(cut)[:-4]), (5, "none.tar", b""), (6, "null.tar", None), (7, "text.tar", b"text" * 500), (8, "empty.tar", tar_bytes([]))]
    got = repack(spark.createDataFrame(rows, "archive_id bigint, path string, content binary"), f"file://{tmp_path}/out", LIMIT).collect()
    first_six = {x for x in _images(other) if x[0] <= 10}
    want = {1: _images(whole), 2: _images(whole), 3: first_six, 4: _images(other)}
    assert {(r.archive_id, r.member_index, r.member_name, r.md5) for r in got} == {(a, i, f"{a}/{i}/{n}", d) for a, files in want.items() for i, n, d in files}
    assert len(got) == sum(map(len, want.values())) and {r.archive_id for r in got if r.salvaged} == {3, 4}
    tars = {}
    for r in got:
        tars.setdefault(r.tar, []).append(r.size)
    assert all(len(sizes) == 1 or sum(sizes) <= LIMIT for sizes in tars.values())
    assert len(tars) <= 1 + 2 * sum(r.size for r in got) / LIMIT
    damaged = {r.archive_id: r.images for r in spark.read.parquet(f"file://{tmp_path}/out/damaged").collect()}
    assert damaged == {3: 6, 4: len(want[4]), 5: 0, 6: 0, 7: 0}


def test_archives_without_images(spark, tmp_path):
    rows = [(1, "a.tar", tar_bytes([("file", "a.txt", b"x")]))]
    assert repack(spark.createDataFrame(rows, "archive_id bigint, path string, content binary"), f"file://{tmp_path}/out", LIMIT).count() == 0


@pytest.mark.parametrize("sizes", [[50] * 7, [51] * 7, [100, 1, 100, 1], [1], [30, 300, 20, 50, 50, 50, 49]])
def test_tars_keep_both_limits(spark, sizes):
    df = spark.createDataFrame([(i // 3, i, s) for i, s in enumerate(sizes)], "archive_id bigint, member_index int, size bigint")
    tars = {}
    for r in assign_tars(df, 100).collect():
        tars.setdefault(r.shard, []).append(r.size)
    assert all(len(t) == 1 or sum(t) <= 100 for t in tars.values()) and len(tars) <= 1 + 2 * sum(sizes) / 100
    assert sorted(s for t in tars.values() for s in t) == sorted(sizes)


def test_gunzip_up_to_the_fault():
    data = np.random.default_rng(0).integers(0, 50, 300_000, dtype=np.uint8).tobytes()
    packed = gzip.compress(data)
    assert gunzip_prefix(packed) == (data, True) and gunzip_prefix(packed * 2 + b"\0" * 9) == (data * 2, True)
    assert gunzip_prefix(packed[:-8] + b"wrong sum") == (data, False) and gunzip_prefix(packed + b"more") == (data, False)
    part, whole = gunzip_prefix(packed[: len(packed) // 2])
    assert not whole and data.startswith(part) and len(part) > 100_000
