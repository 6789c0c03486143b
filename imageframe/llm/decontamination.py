"""Benchmark items inside documents, by a MinHash containment search.

Texts are sets of word shingles.  An item counts as contained if at least a
given share of its shingles stands in the document.  Comparing whole sets would
hide a short item inside a long document, so only the item is sketched, by its
smallest shingle hashes, and every shingle of a document is looked up in the
sketches.  Items are partitioned by size.  Each partition keeps one hash more
than its largest item may miss, so a contained item always has a hash in
common with the document and no item is lost.  The pairs found are verified by
exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imageframe.llm.storage import sized, store
from imageframe.session import read_table


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\s\p{Punct}]+"), "")


def shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words; case, white space and ASCII punctuation don't count."""
    found = _words(text)

    def hashes(found: Column) -> Column:
        starts = F.when(F.size(found) >= words, F.sequence(F.lit(0), F.size(found) - words))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(words))))

    # As the argument of a function the words are split once, not anew for every shingle.
    return F.transform(F.array(found), hashes)[0]


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    An item is contained if ``percent`` % or more of its distinct shingles
    stand in the document.  An item with fewer words than a shingle is one
    shingle as it is.  Null and empty texts and rows without an id match nothing.  Rows that share an id
    count as one text.  Returns the two ids, ``n_shingles`` (of the item) and
    ``containment`` (0 to 1), one row per pair.
    """
    item_rows = items.select(F.col(f"`{item_id_col}`").alias("item"), F.explode(shingles(F.col(f"`{item_text_col}`"), shingle_words)).alias("shingle"))
    item_rows = store(item_rows.where("item IS NOT NULL").distinct(), "benchmark-shingles")
    sizes = item_rows.groupBy("item").agg(F.count("*").alias("n"))
    # A partition holds the sizes from one power of two to the next.
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    sizes = sizes.withColumn("kept", F.floor(largest * (100 - percent) / 100).cast("int") + 1)
    order = Window.partitionBy("item").orderBy(F.xxhash64("shingle", F.lit("order")), "shingle")
    sketch = store(item_rows.join(sizes, "item").withColumn("rank", F.row_number().over(order)).where("rank <= kept").select("item", "shingle"), "benchmark-sketches")

    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text")).where("doc IS NOT NULL")
    rows = texts.select("doc", F.explode(shingles(F.col("text"), shingle_words)).alias("shingle"))
    pairs = store(rows.join(sized(sketch), "shingle").select("doc", "item").distinct(), "benchmark-candidates")

    met = texts.join(sized(pairs.select("doc").distinct()), "doc", "left_semi")
    rows = met.select("doc", F.explode(shingles(F.col("text"), shingle_words)).alias("shingle"))
    shared = rows.join(sized(item_rows), "shingle").distinct().groupBy("doc", "item").agg(F.count("*").alias("shared"))
    found = shared.join(sized(pairs), ["doc", "item"], "left_semi").join(sized(sizes), "item")
    found = found.where(100 * F.col("shared") >= percent * F.col("n")).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_id_col), F.col("n").alias("n_shingles"), (F.col("shared") / F.col("n")).alias("containment"))

    # Short items stand in a document as a whole or not at all.
    count = F.size(_words(F.col(f"`{item_text_col}`")))
    short = items.where((count > 0) & (count < shingle_words))
    for words in sorted(row[0] for row in short.select(count).distinct().collect()):
        wanted = short.where(count == words).select(F.col(f"`{item_id_col}`").alias("item"), shingles(F.col(f"`{item_text_col}`"), words)[0].alias("shingle"))
        wanted = store(wanted.where("item IS NOT NULL").distinct(), "short-items")
        rows = texts.select("doc", F.explode(F.array_distinct(shingles(F.col("text"), words))).alias("shingle")).join(sized(wanted), "shingle")
        found = found.union(rows.select("doc", "item").distinct().select("doc", "item", F.lit(1).cast("bigint"), F.lit(1.0)))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
