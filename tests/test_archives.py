import hashlib
import gzip

from pyspark.sql import functions as F

from imageframe.sources import archives as A
from images_for_tests import pattern, png, tar_bytes

IMG = png(pattern(4, 4))
MESSY = [
    ("dir", "images", None),
    ("symlink", "images/link.jpg", "1.jpg"),
    ("file", "images/._1.jpg", b"\x00\x05\x16\x07sidecar"),
    ("file", "images/1.jpg", IMG),
    ("file", "README.txt", b"made up for the test"),
    ("file", "images/empty.jpg", b""),
    ("file", "images/1.jpg", IMG),
    ("file", "../escape.jpg", IMG),
    ("hardlink", "images/again.jpg", "images/1.jpg"),
]


def test_messy_archive_lists_every_regular_member_in_order():
    entries = A.read_tar(tar_bytes(MESSY))
    regular = [(name, payload) for kind, name, payload in entries if kind == "file"]
    assert [n for n, _ in regular] == ["images/._1.jpg", "images/1.jpg", "README.txt", "images/empty.jpg",
                                       "images/1.jpg", "../escape.jpg"]
    assert [k for k, _, _ in entries].count("symlink") == 1


def test_compressed_and_plain_give_the_same_entries():
    plain, packed = tar_bytes(MESSY), tar_bytes(MESSY, gz=True)
    assert A.read_tar(plain) == A.read_tar(packed)
    assert A.kind_of(packed) == "gzip" and A.kind_of(plain) == "tar"


def test_unreadable_archives():
    data = tar_bytes(MESSY)
    assert A.read_tar(data[: len(data) // 2]) is None
    assert A.read_tar(gzip.compress(data)[:-20]) is None
    assert A.read_tar(b"d41d8cd98f00b204e9800998ecf8427e  x.tar\n") is None
    assert A.read_tar(b"") is None
    assert A.read_tar(tar_bytes([])) == []


def test_explode_in_spark(spark):
    rows = [(1, "a.tar", tar_bytes(MESSY)), (2, "b.tgz", tar_bytes(MESSY, gz=True)), (3, "c.tar", b"junk"),
            (4, "d.tar", tar_bytes([]))]
    df = spark.createDataFrame(rows, "archive_id long, path string, content binary")
    members = A.explode_archives(df, with_content=False).orderBy("archive_id", "member_index").collect()
    assert [r["archive_id"] for r in members] == [1] * 6 + [2] * 6
    first = [r for r in members if r["archive_id"] == 1]
    assert [r["member_index"] for r in first] == list(range(6))
    assert first[3]["md5"] == "d41d8cd98f00b204e9800998ecf8427e" and first[3]["size"] == 0
    assert first[1]["md5"] == hashlib.md5(IMG).hexdigest()
    status = {r["archive_id"]: (r["kind"], r["readable"], r["members"]) for r in A.archive_status(df, keep=("archive_id", "path")).collect()}
    assert status == {1: ("tar", True, 6), 2: ("gzip", True, 6), 3: ("other", False, None), 4: ("other", True, 0)}
    kinds = df.select("archive_id", A.container_kind("content").alias("k")).collect()
    assert {r["archive_id"]: r["k"] for r in kinds} == {1: "tar", 2: "gzip", 3: "other", 4: "other"}


def test_archive_queries_on_a_crafted_table(spark, tmp_path):
    import datetime as dt

    from imageframe.plans import archives as plans

    unsafe = tar_bytes([
        ("file", "a.jpg", IMG),
        ("file", "../escape.jpg", IMG),
        ("file", "/abs/x.jpg", IMG),
        ("file", "a.jpg", IMG),
        ("symlink", "dir/._link.jpg", "a.jpg"),
    ])
    rows = [
        (1, "x/one.tar", unsafe),
        (2, "x/two.tar.gz", tar_bytes(MESSY, gz=True)),
        (3, "x/three.TAR", unsafe),
        (4, "x/sums.md5", b"made up for the test"),
    ]
    t = dt.datetime(2026, 3, 1)
    table = spark.createDataFrame(
        [(aid, "d", path, t, len(data), data) for aid, path, data in rows],
        "archive_id long, dataset string, path string, modification_time timestamp, length long, content binary",
    )
    folder = str(tmp_path / "tables")
    table.write.parquet(f"{folder}/archives.parquet")

    problems = {(r.archive_id, r.entry_index): list(r.problems) for r in plans.unsafe_member_names(spark, folder).collect()}
    assert problems[(1, 1)] == ["escape"]
    assert problems[(1, 2)] == ["absolute"]
    assert problems[(1, 3)] == ["repeated"]
    assert problems[(1, 4)] == ["link", "sidecar"]
    assert (1, 0) not in problems

    listed = {r.archive_id: (r.kind, r.readable, r.suffix_ok) for r in plans.list_archive_files(spark, folder).collect()}
    assert listed == {1: ("tar", True, True), 2: ("gzip", True, True), 3: ("tar", True, False), 4: ("other", False, False)}
