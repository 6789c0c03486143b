import pytest

from imageframe.functions import paths as P


def test_labels_from_names_and_folders(spark):
    paths = ["x/cat.1.jpg", "x/Cat.2.jpg", "Dogs/3.jpg", "dogs-vs-cats/dog.4.jpg", "x/bird.jpg", "x/ cat.7.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(P.label_by_prefix("path").alias("a"), P.label_by_name_or_parent("path").alias("b")).collect()
    assert [r["a"] for r in got] == [0, 1, 1, 1, 1, 1]
    assert [r["b"] for r in got] == [0, 0, 1, 0, None, None]


def test_flat_glob_and_extensions(spark):
    names = ["r/a.jpg", "r/b.jpeg", "r/C.JPG", "r/d.png", "r/sub/e.jpg", "r/_f.jpg", "r/noext", "r/.jpg"]
    df = spark.createDataFrame([(n,) for n in names], "path string")
    got = df.select("path", P.matches_flat_glob("path").alias("g"), P.extension("path").alias("e"),
                    P.folder_of("path").alias("f")).collect()
    assert [r["path"] for r in got if r["g"]] == ["r/a.jpg", "r/b.jpeg", "r/sub/e.jpg", "r/_f.jpg", "r/.jpg"]
    assert [r["e"] for r in got] == ["jpg", "jpeg", "jpg", "png", "jpg", "jpg", "", "jpg"]
    assert got[4]["f"] == "r/sub"


def test_utc_calendar_helpers(spark):
    df = spark.sql("SELECT timestamp_micros(1772755200000000 + 3 * 3600000000 + 17) AS t")
    row = df.select(P.utc_day("t").alias("d"), P.utc_week_monday("t").alias("w"), P.utc_hour_start("t").alias("h")).first()
    assert str(row["d"]) == "2026-03-06" and str(row["w"]) == "2026-03-02"


def _state(catalog):
    return sorted(tuple(r) for r in catalog.table().select("path", "file_id", "versions").collect())


def test_sample_lines_pad_names_without_cutting(spark):
    from imageframe.plans.archives import prediction_lines

    long_name = "x" * 30 + ".jpg"
    rows = [(1, 0, "images/112.jpg", 0, 1), (1, 1, f"a/{long_name}", 1, 1), (1, 2, "über.jpg", 1, 0)]
    df = spark.createDataFrame(rows, "archive_id long, member_index int, member_name string, cnn_pred int, tint_pred int")
    lines = {r.member_index: r.line for r in prediction_lines(df).collect()}
    assert lines[0] == "112.jpg" + " " * 18 + "  CNN=cat,  Tint=dog"
    assert lines[1] == long_name + "  CNN=dog,  Tint=dog"
    assert lines[2] == "über.jpg" + " " * 17 + "  CNN=dog,  Tint=cat"
