"""Streaming jobs over landing folders built by the tests, with a stop and restart in the middle."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from imageframe.streaming import jobs as J
from images_for_tests import pattern, png, tar_bytes

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _listing_rows():
    # Made-up listing rows: file 1 is delivered three times, file 3 arrives two days late.
    rows = []
    for fid, path, mod_h, scan_h, copies in [
        (1, "hdfs://x/datasets/a/cat.1.jpg", 0, 1, 3),
        (2, "hdfs://x/datasets/a/dogs/2.jpg", 0, 2, 1),
        (3, "hdfs://x/datasets/a/cat.3.jpg", 1, 50, 1),
        (4, "hdfs://x/datasets/a/bird.4.jpg", 2, 60, 2),
    ]:
        for _ in range(copies):
            rows.append((fid, "a", path, T0 + dt.timedelta(hours=mod_h), 5, png(pattern(4, 4, seed=fid)),
                         T0 + dt.timedelta(hours=scan_h)))
    return rows


SCHEMA = ("file_id long, dataset string, path string, modification_time timestamp, length long, content binary, "
          "scanned_at timestamp")


def _land(spark, folder, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice-{part:03d}")


def test_dedupe_and_windowed_counts_survive_a_restart(spark, tmp_path):
    rows = sorted(_listing_rows(), key=lambda r: r[6])
    base = str(tmp_path)
    landing, ck, out = f"{base}/in", f"{base}/ck", f"{base}/out"
    ck2, out2, late = f"{base}/ck2", f"{base}/out2", f"{base}/late"
    schema = spark.createDataFrame([], SCHEMA).schema
    for part, chunk in enumerate([rows[:3], rows[3:]]):
        _land(spark, landing, chunk, SCHEMA, part)
        J.dedupe_files(J.read_landing(spark, landing, schema), ck, out)
        J.label_counts_windowed(J.read_landing(spark, landing, schema), ck2, out2, late)
    final = {r["file_id"]: r["deliveries"] for r in J.read_dedupe_files(spark, out).collect()}
    assert final == {1: 3, 2: 1, 3: 1, 4: 2}
    counts = {(r["window_start"].hour, r["label"]): r["files"] for r in J.read_label_counts(spark, out2).collect()}
    assert counts == {(8, 0): 1, (8, 1): 1}
    late_ids = sorted(r["file_id"] for r in J.all_rows(spark, late).collect())
    assert late_ids == [3, 4]


def test_a_very_late_file_is_not_lost(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    # Made-up listing rows: the last to land was scanned weeks before the others.
    for part, (fid, day) in enumerate([(1, 20), (2, 21), (3, 0)]):
        row = (fid, "a", f"x/cat.{fid}.jpg", T0, 5, b"", T0 + dt.timedelta(days=day))
        _land(spark, f"{base}/in", [row], SCHEMA, part)
        J.dedupe_files(J.read_landing(spark, f"{base}/in", schema), f"{base}/ck", f"{base}/out")
    assert sorted(r["file_id"] for r in J.read_dedupe_files(spark, f"{base}/out").collect()) == [1, 2, 3]


def test_run_monitor_takes_lines_in_any_order(spark, tmp_path):
    lines = [
        (7, T0 + dt.timedelta(minutes=m), e, 1.0 / (m + 1), acc)
        for m, e, acc in [(0, 1, 0.5), (10, 2, 0.7), (20, 3, 0.6), (30, 1, 0.9)]
    ]
    schema = "run_id long, logged_at timestamp, epoch int, loss double, val_accuracy double"
    base = str(tmp_path)
    # Newest line first, one line delivered twice.
    for part, chunk in enumerate([[lines[3]], [lines[1], lines[1]], [lines[0], lines[2]]]):
        _land(spark, f"{base}/in", chunk, schema, part)
        J.run_monitor(J.read_landing(spark, f"{base}/in", spark.createDataFrame([], schema).schema), f"{base}/ck", f"{base}/out")
    r = J.read_run_monitor(spark, f"{base}/out").first()
    assert (r["last_epoch"], r["best_accuracy"], r["lines"]) == (1, 0.9, 4)
    assert r["last_logged_at"] == T0 + dt.timedelta(minutes=30)


def test_archive_stream_emits_members_once(spark, tmp_path):
    img = png(pattern(4, 4))
    good = tar_bytes([("file", "images/._1.jpg", b"\x00\x05\x16\x07"), ("file", "images/1.jpg", img)])
    schema = "archive_id long, dataset string, path string, modification_time timestamp, length long, content binary"
    base = str(tmp_path)
    batches = [
        [(1, "d", "x/a.tar", T0, len(good), good)],
        [(2, "d", "x/b.tgz", T0, 4, b"junk"), (3, "d", "x/c.md5", T0, 3, b"abc")],
    ]
    for part, chunk in enumerate(batches):
        _land(spark, f"{base}/in", chunk, schema, part)
        J.explode_archives_stream(J.read_landing(spark, f"{base}/in", spark.createDataFrame([], schema).schema),
                                  f"{base}/ck", f"{base}/out", f"{base}/bad")
    members = sorted((r["archive_id"], r["member_index"], r["is_sidecar"]) for r in J.all_rows(spark, f"{base}/out").collect())
    assert members == [(1, 0, True), (1, 1, False)]
    assert [r["archive_id"] for r in J.all_rows(spark, f"{base}/bad").collect()] == [2]


def test_a_replayed_batch_is_read_once(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    for _attempt in range(2):
        rows.write.mode("errorifexists").parquet(J.attempt_path(out, 0))
    spark.createDataFrame([(3, "c")], "k long, v string").write.parquet(J.attempt_path(out, 1))
    assert sorted(r.k for r in J.all_rows(spark, out).collect()) == [1, 2, 3]
