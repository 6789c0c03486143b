"""Laws the queries must keep on the real tables, checked against brute-force answers."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from imageframe.plans import archives, listing, pixels, storage


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW image_files AS SELECT * FROM '{data_dir}/image_files.parquet'")
    return con.execute(sql).fetchall()


def test_approximate_counts_stay_within_bounds(spark, data_dir):
    got = {r["dataset"]: (r["paths"], r["contents"]) for r in listing.approx_distinct_paths(spark, data_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in _duck(
        data_dir, "SELECT dataset, count(DISTINCT path), count(DISTINCT md5(content)) FROM image_files GROUP BY 1")}
    assert got.keys() == exact.keys()
    for k, pair in exact.items():
        for estimate, truth in zip(got[k], pair):
            assert abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth), (k, estimate, truth)


def test_size_quantiles_are_real_values_near_the_exact_rank(spark, data_dir):
    rows = _duck(data_dir, "SELECT dataset, list(length ORDER BY length) FROM (SELECT DISTINCT ON (file_id) * FROM image_files) GROUP BY 1")
    lengths = {r[0]: r[1] for r in rows}
    for r in listing.approx_size_quantiles(spark, data_dir).collect():
        values = lengths[r["dataset"]]
        n = len(values)
        assert r["files"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_augmentation_laws(spark, data_dir):
    flips = pixels.random_flip(spark, data_dir).collect()
    share = sum(r["flipped"] for r in flips) / len(flips)
    assert abs(share - 0.5) <= 3 / math.sqrt(2 * len(flips))
    sizes = {r["file_id"]: r for r in pixels.resize_shorter_side(spark, data_dir).collect()}
    for r in pixels.random_resized_crop(spark, data_dir).collect():
        s = sizes[r["file_id"]]
        assert min(s["out_height"], s["out_width"]) == 256
        assert 0 <= r["top"] and r["top"] + r["box_h"] <= s["out_height"]
        assert 0 <= r["left"] and r["left"] + r["box_w"] <= s["out_width"]


def test_packed_shards_round_trip(spark, data_dir):
    packed = storage.pack_tar_shards(spark, data_dir).collect()
    current = {r[0]: r[1] for r in _duck(data_dir, """
        SELECT path, md5(arg_max(content, (modification_time, file_id))) FROM image_files GROUP BY path""")}
    assert len(packed) == len(current)
    by_name = {r["member_name"]: r["md5"] for r in packed}
    assert by_name == {p.split("://", 1)[1].split("/", 1)[1]: m for p, m in current.items()}
    sizes = {}
    for r in packed:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + 1
    mean = len(packed) / 16
    assert len(sizes) == 16 and max(sizes.values()) <= 2 * mean and min(sizes.values()) >= mean / 2


def test_rebalance_keeps_every_member(spark, data_dir):
    rows = archives.rebalance_partitions(spark, data_dir).collect()
    members = archives.members(spark, data_dir, with_content=False).select("archive_id", "member_index").collect()
    assert sorted((r[0], r[1]) for r in rows) == sorted((r[0], r[1]) for r in members)
    counts = {}
    for r in rows:
        counts[r["partition_id"]] = counts.get(r["partition_id"], 0) + 1
    assert set(counts) <= set(range(8)) and max(counts.values()) <= 2 * len(rows) / 8 + 8


def test_csv_reads_back_the_written_names(spark, data_dir):
    back = storage.write_predictions_csv(spark, data_dir).collect()
    names = sorted(r[0] for r in _duck(data_dir, "SELECT DISTINCT regexp_extract(path, '[^/]*$') FROM image_files"))
    assert sorted({r["filename"] or "" for r in back}) == sorted(set(names))


def _brute_force_archives(data_dir):
    import math as _m

    import pyarrow.parquet as pq

    from imageframe.functions import codec
    from imageframe.sources.archives import read_tar

    table = pq.read_table(f"{data_dir}/archives.parquet", columns=["archive_id", "content"]).to_pylist()
    summary = {}
    for row in table:
        entries = read_tar(row["content"])
        if entries is None:
            summary[row["archive_id"]] = None
            continue
        files = [(name, payload) for kind, name, payload in entries if kind == "file"]
        images = sum(codec.decode(p) is not None for _, p in files)
        sidecars = sum(name.rsplit("/", 1)[-1].startswith("._") for name, _ in files)
        empty = sum(len(p) == 0 for _, p in files)
        summary[row["archive_id"]] = (len(files), images, sidecars, empty, _m.ceil(images / 8))
    return summary


def test_archive_counts_match_a_plain_python_walk(spark, data_dir):
    want = _brute_force_archives(data_dir)
    got = {r["archive_id"]: None if not r["readable"] else (r["members"], r["images"], r["sidecars"], r["empty"], r["batches"])
           for r in archives.archive_member_summary(spark, data_dir).collect()}
    assert got == want
    c = archives.count_images(spark, data_dir).first()
    readable = [v for v in want.values() if v is not None]
    assert c["archives_read"] == len(readable) and c["archives_unreadable"] == len(want) - len(readable)
    assert c["members_loaded"] == sum(v[0] for v in readable) and c["images_decoded"] == sum(v[1] for v in readable)
    assert c["sidecars"] == sum(v[2] for v in readable)
    batches = {r["batch_size"]: r["batches"] for r in archives.count_batches(spark, data_dir).collect()}
    assert batches[8] == sum(v[4] for v in readable)


def _tree_label(path):
    name = path.rsplit("/", 1)[-1].lower()
    parent = path.rsplit("/", 2)[-2].lower() if path.count("/") >= 1 else ""
    if name.startswith("cat") or "cat" in parent:
        return 0
    if name.startswith("dog") or "dog" in parent:
        return 1
    return None


def test_quarantine_reasons_follow_their_order(spark, tmp_path):
    import datetime as dt

    from images_for_tests import pattern, png

    good = png(pattern(4, 4))
    t = dt.datetime(2026, 3, 1)
    # Made-up listing rows, one per reason, plus a good file and a repeated row.
    rows = [
        (1, "hdfs://x/datasets/d/cats/ok.jpg", len(good), good),
        (2, "hdfs://x/datasets/d/cats/wrong.jpg", 999, good),
        (3, "hdfs://x/datasets/d/cats/empty.jpg", 0, b""),
        (4, "hdfs://x/datasets/d/cats/._side.jpg", 8, b"\x00\x05\x16\x07side"),
        (5, "hdfs://x/datasets/d/cats/_thumb-1.jpg", len(good), good),
        (6, "hdfs://x/datasets/d/cats/notes.txt", 20, b"made up for the test"),
        (7, "hdfs://x/datasets/d/birds/b.jpg", len(good), good),
        (7, "hdfs://x/datasets/d/birds/b.jpg", len(good), good),
    ]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(fid, "d", p, t, n, c, t) for fid, p, n, c in rows],
        "file_id long, dataset string, path string, modification_time timestamp, length long, content binary, "
        "scanned_at timestamp",
    ).write.parquet(f"{folder}/image_files.parquet")
    got = {r.file_id: r.reason for r in pixels.quarantine_bad_files(spark, folder).collect()}
    assert got == {2: "length_mismatch", 3: "empty", 4: "sidecar", 5: "hidden", 6: "not_image", 7: "no_label"}


def test_folder_scans_on_a_crafted_listing(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    names = ["a.jpg", "b.jpeg", "C.JPG", "d.png", "sub/e.jpg", "_f.jpg", "10.jpg", "2.jpg"]
    rows = [(i, "pets", f"hdfs://lake/datasets/pets/{n}", t, 1, b"x", t) for i, n in enumerate(names)]
    rows.append((99, None, "hdfs://lake/datasets/unsorted/z.JPEG", t, 1, b"x", t))
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        rows, "file_id long, dataset string, path string, modification_time timestamp, length long, content binary, "
              "scanned_at timestamp",
    ).write.parquet(f"{folder}/image_files.parquet")

    flat = sorted((r.folder.rsplit("/", 1)[-1], r.name, r.rank) for r in listing.scan_image_dir(spark, folder).collect())
    assert flat == [("pets", "10.jpg", 1), ("pets", "2.jpg", 2), ("pets", "_f.jpg", 3), ("pets", "a.jpg", 4),
                    ("pets", "b.jpeg", 5), ("sub", "e.jpg", 1)]
    tree = sorted((r.root.rsplit("/", 1)[-1], r.rel_path, r.rank)
                  for r in listing.scan_image_tree(spark, folder, lake_root="hdfs://lake/datasets").collect())
    assert tree == [("pets", "10.jpg", 1), ("pets", "2.jpg", 2), ("pets", "C.JPG", 3), ("pets", "_f.jpg", 4),
                    ("pets", "a.jpg", 5), ("pets", "b.jpeg", 6), ("pets", "sub/e.jpg", 7), ("unsorted", "z.JPEG", 1)]
    with pytest.raises(listing.NoMatchingFiles):
        listing.scan_image_dir(spark, folder, folders=["hdfs://lake/datasets/none"])


def test_training_log_reports_on_a_crafted_log(spark, tmp_path):
    import datetime as dt

    from imageframe.plans import training_logs

    t = dt.datetime(2026, 3, 1)
    # Run 1: epochs 1-3, then a resume that starts again at epoch 1; run 2 never rises above 0.
    lines = [(1, 1, 0.5), (1, 2, 0.8), (1, 3, 0.8), (1, 1, 0.6), (2, 1, 0.0), (2, 2, 0.0)]
    rows = [(run, "cnn", e, 5, 32, 1e-3, 0.5, acc, 0.5, 10.0, t + dt.timedelta(minutes=i))
            for i, (run, e, acc) in enumerate(lines)]
    rows.append(rows[1])  # a line shipped twice
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        rows, "run_id long, model string, epoch int, epochs_planned int, batch_size int, lr double, loss double, "
              "val_accuracy double, val_precision double, seconds double, logged_at timestamp",
    ).write.parquet(f"{folder}/train_epochs.parquet")
    best = {r.run_id: (r.epoch, r.val_accuracy, r.lines) for r in training_logs.best_epoch(spark, folder).collect()}
    assert best == {1: (2, 0.8, 4)}
    saves = sorted((r.segment, r.epoch, r.val_accuracy, r.previous_best)
                   for r in training_logs.checkpoint_saves(spark, folder).where("run_id = 1").collect())
    assert saves == [(1, 1, 0.5, 0.0), (1, 2, 0.8, 0.5), (2, 1, 0.6, 0.0)]
    resumed = {r.run_id: (r.restarts, r.epochs_before, r.lines) for r in training_logs.resumed_run_detection(spark, folder).collect()}
    assert resumed == {1: (1, 3, 4)}


def test_bench_reports_on_crafted_runs(spark, tmp_path):
    import datetime as dt

    from imageframe.plans import benchmarks

    t = dt.datetime(2026, 3, 1)
    # (run, workers, partitions, batch, loaded, scored, batches, seconds), made up for the test.
    runs = [
        (1, 1, 4, 8, 512, 256, 35, 23.11),     # half scored: one sidecar per image
        (2, 1, 0, 8, 100, 90, 20, None),       # failed, and too many batches for one partition
        (3, 2, 4, 8, 10, 12, 1, 0.0),          # zero time, more scored than loaded, too few batches
        (4, 2, 4, 0, 10, 5, 1, 1.0),           # bad batch size, reported alone
        (5, 2, 4, 8, 10, 0, 0, 2.0),           # nothing scored
    ]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(r, "lab-a", w, 4, p, b, "x.tar", lo, sc, ba, s, t) for r, w, p, b, lo, sc, ba, s in runs],
        "run_id long, cluster string, workers int, cores_per_worker int, partitions int, batch_size int, "
        "archive_path string, images_loaded long, images_scored long, batches long, seconds double, started_at timestamp",
    ).write.parquet(f"{folder}/bench_runs.parquet")
    problems = {r.run_id: list(r.problems) for r in benchmarks.validate_bench_runs(spark, folder).collect()}
    assert problems == {
        1: ["half_scored"],
        2: ["failed", "batches_high"],
        3: ["zero_time", "scored_gt_loaded", "batches_low"],
        4: ["bad_batch_size"],
        5: ["half_scored"],
    }
    report = {r.run_id: (r.reported_rate, r.scored_rate, r.inflation) for r in benchmarks.throughput_report(spark, folder).collect()}
    assert abs(report[1][0] - 512 / 23.11) < 1e-9 and report[1][2] == 2.0
    assert report[2][:2] == (None, None)
    assert report[3][:2] == (float("inf"), float("inf"))
    assert report[5][2] is None


def test_balance_and_size_census_on_a_crafted_listing(spark, tmp_path):
    import datetime as dt

    from images_for_tests import pattern, png

    t = dt.datetime(2026, 3, 1)
    small, grey = png(pattern(10, 300, 3)), png(pattern(250, 240, 1))
    # Made-up listing: an old version of cat.1 is superseded by an undecodable one.
    rows = [
        (1, "d", "hdfs://x/datasets/d/cat.1.jpg", t, small),
        (2, "d", "hdfs://x/datasets/d/cat.1.jpg", t + dt.timedelta(days=1), b"<html>made up</html>"),
        (3, "d", "hdfs://x/datasets/d/dogs/9.jpg", t, grey),
        (4, "d", "hdfs://x/datasets/d/bird.jpg", t, small),
        (5, None, "hdfs://x/datasets/unsorted/Cat.5.jpg", t, grey),
    ]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(fid, ds, p, m, len(c), c, m) for fid, ds, p, m, c in rows],
        "file_id long, dataset string, path string, modification_time timestamp, length long, content binary, "
        "scanned_at timestamp",
    ).write.parquet(f"{folder}/image_files.parquet")
    balance = {r.dataset: (r.cats, r.dogs, r.unlabelled, r.undecodable, r.dog_share)
               for r in pixels.dataset_label_balance(spark, folder).collect()}
    assert balance == {"d": (1, 1, 1, 1, 0.5), None: (1, 0, 0, 0, 0.0)}
    census = {(r.dataset, r.channels): (r.images, r.min_side, r.max_side, r.upscaled)
              for r in pixels.image_size_census(spark, folder).collect()}
    assert census == {("d", 3): (2, 10, 300, 2), ("d", 1): (1, 240, 250, 0), (None, 1): (1, 240, 250, 0)}


def test_throughput_summary_on_crafted_runs(spark, tmp_path):
    import datetime as dt

    from imageframe.plans import benchmarks

    t = dt.datetime(2026, 3, 1)
    # (run, cluster, workers, scored, seconds), made up for the test; rates 10, 20, 40, 30 and a failure.
    runs = [(1, "a", 1, 100, 10.0), (2, "a", 1, 200, 10.0), (3, "a", 2, 400, 10.0), (4, "a", 2, 300, 10.0),
            (5, "a", 2, 300, None), (6, "b", 2, 50, 1.0)]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(r, c, w, 4, 4, 8, "x.tar", s, s, 1 + s // 8, sec, t) for r, c, w, s, sec in runs],
        "run_id long, cluster string, workers int, cores_per_worker int, partitions int, batch_size int, "
        "archive_path string, images_loaded long, images_scored long, batches long, seconds double, started_at timestamp",
    ).write.parquet(f"{folder}/bench_runs.parquet")
    by_config = {r.workers: (r.runs, r.median_rate, r.best_rate, r.failed)
                 for r in benchmarks.throughput_by_config(spark, folder).collect()}
    assert by_config == {1: (2, 15.0, 20.0, 0), 2: (3, 40.0, 50.0, 1)}
    scaling = {(r.cluster, r.workers): (r.mean_rate, r.speedup, r.efficiency)
               for r in benchmarks.scaling_efficiency(spark, folder).collect()}
    assert scaling[("a", 1)] == (15.0, 1.0, 1.0)
    assert scaling[("a", 2)] == (35.0, 35.0 / 15.0, 35.0 / 30.0)
    assert scaling[("b", 2)] == (50.0, None, None)


def test_late_arrival_boundary(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0)
    day = dt.timedelta(days=1)
    rows = [(1, t, t + day), (2, t, t + day + dt.timedelta(microseconds=1)), (2, t, t + day + dt.timedelta(microseconds=1)),
            (3, t, t + dt.timedelta(days=3, hours=6))]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(f, "d", f"hdfs://x/{f}.jpg", m, 1, b"x", s) for f, m, s in rows],
        "file_id long, dataset string, path string, modification_time timestamp, length long, content binary, "
        "scanned_at timestamp",
    ).write.parquet(f"{folder}/image_files.parquet")
    r = listing.late_arrival_report(spark, folder).first()
    assert (str(r.day), r.files, r.late, r.p99_over_day) == ("2026-03-01", 3, 2, True)
    assert abs(r.max_delay_hours - 78.0) < 1e-9
