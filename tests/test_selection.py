import datetime as dt

from pyspark.sql import functions as F

from images_for_tests import pattern, png
from imageframe.operators import images as I
from imageframe.operators.versions import one_delivery
from imageframe.plans import pixels

DAY = dt.datetime(2026, 3, 1)


def _listing(spark, folder):
    """Made-up listing: file 1 is delivered three times and then replaced by file 4, file 2 twice; file 3 is a version older than file 2's."""
    rows = [(1, "x/cat.1.jpg", 0), (2, "x/dog.2.jpg", 5), (1, "x/cat.1.jpg", 0), (3, "x/dog.2.jpg", 1), (4, "x/cat.1.jpg", 2), (2, "x/dog.2.jpg", 5), (1, "x/cat.1.jpg", 0)]
    table = [(i, "a", path, DAY + dt.timedelta(hours=h), 9, png(pattern(4, 4, seed=i)), DAY) for i, path, h in rows]
    schema = "file_id long, dataset string, path string, modification_time timestamp, length long, content binary, scanned_at timestamp"
    spark.createDataFrame(table, schema).repartition(3).write.parquet(f"{folder}/image_files.parquet")
    return spark.read.parquet(f"{folder}/image_files.parquet")


def test_each_file_is_decoded_once_and_outdated_versions_never(spark, tmp_path):
    files = _listing(spark, str(tmp_path))
    for current, want in ((False, [1, 2, 3, 4]), (True, [2, 4])):
        decoded = spark.sparkContext.accumulator(0)

        def count(rgb, _args, decoded=decoded):
            decoded.add(1)
            return (1,)

        rows = I.features_of(one_delivery(files, current), count, [I.integer("one")]).collect()
        assert sorted(r.file_id for r in rows) == want and decoded.value == len(want)


def test_selection_without_a_broadcast_gives_the_same_rows(spark, tmp_path, monkeypatch):
    files = _listing(spark, str(tmp_path))
    monkeypatch.setattr("imageframe.operators.versions.BROADCAST_ROWS", 0)
    assert sorted(r.file_id for r in one_delivery(files, current=True).collect()) == [2, 4]
    assert one_delivery(files.where(F.lit(False))).count() == 0


def test_queries_read_the_selected_rows(spark, tmp_path):
    _listing(spark, str(tmp_path))
    assert sorted(r.file_id for r in pixels.to_rgb(spark, str(tmp_path)).collect()) == [1, 2, 3, 4]
    balance = pixels.dataset_label_balance(spark, str(tmp_path)).first()
    assert (balance.cats, balance.dogs, balance.undecodable) == (1, 1, 0)
