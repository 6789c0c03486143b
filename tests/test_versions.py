import datetime as dt

from imageframe.operators.versions import current_file_ids, current_files, version_summary

T = dt.datetime(2026, 3, 1)


def test_latest_version_wins_and_ties_go_to_the_larger_id(spark):
    rows = [
        ("p", 1, T, 10), ("p", 1, T, 10),                       # a repeated delivery
        ("p", 2, T + dt.timedelta(hours=1), 11),
        ("p", 3, T + dt.timedelta(hours=1), 12),                # same time as 2: larger id wins
        ("q", 5, T + dt.timedelta(days=2), 7),
        ("q", 4, T + dt.timedelta(days=1), 6),                  # older version arriving after the newer one
        ("Q", 9, T, 1),                                         # paths compare case-sensitively
    ]
    df = spark.createDataFrame(rows, "path string, file_id long, modification_time timestamp, length long")
    assert sorted(tuple(r) for r in current_file_ids(df).collect()) == [("Q", 9), ("p", 3), ("q", 5)]
    assert sorted(r.file_id for r in current_files(df).collect()) == [3, 5, 9]
    summary = {r.path: (r.file_id, r.delivered, r.versions, r.length) for r in version_summary(df).collect()}
    assert summary == {"p": (3, 4, 3, 12), "q": (5, 2, 2, 7), "Q": (9, 1, 1, 1)}
    again = version_summary(current_files(df))
    assert sorted((r.path, r.file_id) for r in again.collect()) == [("Q", 9), ("p", 3), ("q", 5)]
