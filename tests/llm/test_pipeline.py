"""The pipeline's filters on made-up documents, some of them without an id."""

import pytest
from rows import table, words

import corpus_pipeline as C

PLAIN = {i: " ".join(words(i, 40)) for i in range(6)}
COPY, ITEM = " ".join(words(50, 60)), " ".join(words(70, 20))


def _texts(docs):
    return sorted((r.doc_id is None, r.text or "") for r in docs.collect())


def test_one_of_each_group_of_near_duplicates_stays_with_or_without_ids(spark):
    docs = table(spark, [*PLAIN.items(), (8, COPY), (None, COPY), (None, COPY + " more"), (None, None), (None, "")])
    left = C.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and left.schema["doc_id"] == docs.schema["doc_id"]
    assert _texts(left) == sorted([*((False, t) for t in PLAIN.values()), (False, COPY), (True, ""), (True, "")])


@pytest.mark.parametrize("item", [ITEM, "Short item, here"])
def test_documents_with_benchmark_items_go_with_or_without_ids(spark, tmp_path, item):
    spark.createDataFrame([(1, item), (2, None), (3, "...")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [*PLAIN.items(), (8, f"{PLAIN[1]} {item} end"), (None, f"so {item.lower()}"), (None, "clean text without it"), (None, None)])
    left = C.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert _texts(left) == sorted([*((False, t) for t in PLAIN.values()), (False, PLAIN[0]), (True, "clean text without it"), (True, "")])


def test_secrets_are_cut_out_and_characters_counted_anew(spark):
    secret = "password = hunter2hunter2hunter2"  # made up
    docs = table(spark, [*PLAIN.items(), (8, f"first {secret} last"), (None, None)])
    found = {r.doc_id: r for r in C.remove_secrets(spark, docs, "").collect()}
    assert "hunter2" not in found[8].text and found[8].n_chars == len(found[8].text) and found[1].text == PLAIN[1] and found[None].text is None
