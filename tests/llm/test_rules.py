import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from rows import table, words

from imageframe.llm import rules as R

BLANK = "\x20\x09-\x0D"


def _counts(text):
    found = re.findall(f"[^{BLANK}]+", text)
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(runs)
    lines = [line for line in text.split("\n") if re.search(f"[^{BLANK}]", line)]
    repeated = {k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + 8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    r = random.Random(3)
    passage = " ".join(words(1, 12))
    texts = [(i, "".join(r.choice([" ", "\n", "\t", "a", "é", "#", "x y", passage]) for _ in range(r.randint(0, 60)))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "a " * 9), (203, "a\n\na\n a\na"), (204, "w " * 40000 + "日本 $")]
    stats = R.rule_statistics(table(spark, texts)).where("id != 0")
    got = {row["id"]: tuple(row[c] for c in R.COUNTS[:5]) for row in stats.collect()}
    assert got == {i: _counts(t or "") for i, t in texts if i}


def _labelled(spark):
    """Made-up texts; the bad ones are full of symbols or in capitals with exclamation marks."""
    rows, labels = [], []
    for i in range(600):
        text = words(i, 60)
        bad = i % 7 == 0
        if bad:
            text = [w + "&&&" for w in text] if i % 2 else [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text)))
        labels.append((i, int(not bad)))
    return rows, spark.createDataFrame(labels + [(None, 1), (5, None), (6, 9)], "doc_id bigint, quality int")


def test_unusual_documents_are_found_among_unseen_ones(spark):
    rows, labels = _labelled(spark)
    docs = table(spark, rows + [(900, None), (901, "too short"), (902, "again " * 99)])
    judged = {r["doc_id"]: r for r in R.judge_documents(docs, labels.where("doc_id % 3 != 1 OR doc_id IS NULL")).collect()}
    unseen = [i for i in range(600) if i % 3 == 1]
    assert all(judged[i]["kept"] == (i % 7 != 0) for i in unseen)
    assert all(judged[i]["broken"] and not judged[i]["kept"] for i in (900, 901, 902))


def test_without_labels_the_rules_alone_decide(spark):
    rows, labels = _labelled(spark)
    docs = table(spark, rows[:30] + [(901, "too short")])
    for known in (labels.limit(0), labels.where("quality = 1")):
        judged = R.judge_documents(docs, known).where(F.col("kept") == F.col("broken")).count()
        assert judged == 0
    assert R.judge_documents(docs.limit(0), labels).count() == 0


def test_a_row_far_from_the_others_has_a_short_path():
    x = np.random.default_rng(0).normal(size=(500, 2))
    forest = R.grow_forest(np.vstack([x, [[30, 30]]]))
    assert forest.path_length(np.array([[30.0, 30.0]]))[0] < forest.path_length(x).min()


def test_trees_and_limit_are_learnt_from_every_row(spark):
    r = np.random.default_rng(5)
    counts = r.integers(0, 400, (12_000, len(R.COUNTS)))
    stats = spark.createDataFrame(counts.tolist(), ", ".join(f"{c} bigint" for c in R.COUNTS)).repartition(5)
    of = dict(zip(R.COUNTS, counts.T.astype(float)))
    excess = np.column_stack([np.maximum(of[part] / np.maximum(of[whole], 1) - most, 0) for (part, whole), most in R.USUAL.items()])
    forest, plain = R.fit_forest(stats), R.grow_forest(excess)
    assert np.array_equal(forest.feature, plain.feature) and np.allclose(forest.split, plain.split) and np.allclose(forest.path, plain.path)

    paths, good = r.integers(0, 900, 12_000) / 7, r.random(12_000)
    good = (good < paths / 130).astype(int)
    gains = {limit: ((paths <= limit) & (good == 0)).sum() * good.sum() - ((paths <= limit) & (good == 1)).sum() * (good == 0).sum() for limit in np.unique(paths)}
    best = max(gains, key=lambda limit: (gains[limit], -limit))
    labelled = spark.createDataFrame(list(zip(paths.tolist(), good.tolist())), "path_length double, good int")
    assert R.shortest_path(labelled) == (best + paths[paths > best].min()) / 2


def test_growing_a_tree_level_makes_one_row_a_node_however_the_rows_are_spread(spark, monkeypatch):
    r = np.random.default_rng(6)
    stats = spark.createDataFrame(r.integers(0, 400, (300, len(R.COUNTS))).tolist(), ", ".join(f"{c} bigint" for c in R.COUNTS))
    frame, steps = type(stats), []
    map_in_arrow = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda *args: steps.append(map_in_arrow(*args)) or steps[-1])
    spread = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.minPartitionNum": "12",
              "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    before = {name: spark.conf.get(name, None) for name in spread}
    try:
        for name, value in spread.items():
            spark.conf.set(name, value)
        R.fit_forest(stats)
        made = [step.select("tree", "node").toPandas() for step in steps[:4]]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert [len(nodes) for nodes in made] == [len(nodes.drop_duplicates()) for nodes in made]
    assert len(made[0]) == R.TREES
