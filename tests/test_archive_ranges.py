import tarfile

from pyspark.sql import functions as F

from images_for_tests import tar_bytes
from imageframe.sources import archives as A

ENTRIES = [("file", f"{i % 7}/{'long name ' * (i % 3) * 9}{i}.jpg", bytes([i]) * (i * 37)) for i in range(60)]


def test_members_are_those_of_a_whole_read(spark, tmp_path):
    plain, packed = tar_bytes(ENTRIES), tar_bytes(ENTRIES, gz=True)
    files = {"a.tar": plain, "b.tgz": packed, "empty.tar": tar_bytes([]), "cut.tar": plain[: len(plain) // 2], "cut.tgz": packed[:-30], "none.tar": b""}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    rows = A.read_archive_files(spark, f"file://{tmp_path}").collect()
    for name in ("a.tar", "b.tgz"):
        got = sorted((r.member_index, r.member_name, bytes(r.content)) for r in rows if r.path.endswith(name))
        assert got == [(i, n, d) for i, (_, n, d) in enumerate(ENTRIES)]
    assert len(rows) == 2 * len(ENTRIES)


def test_several_tasks_read_one_archive(spark, tmp_path):
    (tmp_path / "a.tar").write_bytes(tar_bytes(ENTRIES))
    rows = A.read_archive_files(spark, f"file://{tmp_path}/a.tar").withColumn("task", F.spark_partition_id())
    assert rows.select("task").distinct().count() > 3


def test_headers_of_an_archive_above_two_gigabytes(tmp_path):
    large = tarfile.TarInfo("large.jpg")
    large.size = (1 << 31) + 512
    with open(tmp_path / "a.tar", "wb") as f:  # the large member is a hole in the file and takes no disk
        f.write(large.tobuf())
        f.seek(512 + large.size)
        f.write(tar_bytes([("file", "last.jpg", b"end")]))
        length = f.tell()
    with open(tmp_path / "a.tar", "rb") as f:
        found = list(A.tar_entries(f, length))
    assert found[:2] == [("file", "large.jpg", 512, large.size), ("file", "last.jpg", 1024 + large.size, 3)] and found[2][0] == "end"
