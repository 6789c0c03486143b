import hashlib

from pyspark.sql import functions as F
from rows import table, words

from imageframe.llm import manifest as M


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _fold(digests):
    """Root of a list of digests, and the digests beside each one's way up."""
    beside = {i: [] for i in range(len(digests))}
    under = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(a, min(a + 3, len(digests))) for a in range(0, len(digests), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    beside[i] += [digests[j] for j in run if j != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        digests = [_sha("".join(digests[k] for k in run)) for run in runs]
    return digests[0], beside


def test_proofs_equal_those_of_a_tree_built_by_hand(spark):
    # Made-up groups: of one record, of full runs, of a last run with a single record, and one without a name.
    sizes = {None: 2, "a": 1, "b": 9, "z": 28, "é": 10}
    rows = [(i * 7 % 100, group, _sha(f"{group}{i}")) for group, n in sizes.items() for i in range(n)]
    manifest = M.build_manifest(spark.createDataFrame(rows, "id int, name string, digest string").repartition(4), F.col("name"), F.col("id"))
    subroots, proofs = [], {}
    for group in sizes:
        digests = [r[2] for r in sorted(r for r in rows if r[1] == group)] if group else [r[2] for r in sorted(rows[:2], key=lambda r: r[0])]
        subroot, beside = _fold(digests)
        subroots.append(subroot)
        proofs |= {d: (subroot, beside[i]) for i, d in enumerate(digests)}
    root, above = _fold(subroots)
    assert manifest.root == root
    found = M.prove(manifest).select("record.digest", "subroot", M.proof_digests(F.col("path")).alias("proof"), M.fold_root(F.col("digest"), F.col("path")).alias("folded"))
    got = {r.digest: (r.subroot, r.proof, r.folded) for r in found.collect()}
    assert got == {d: (s, beside + above[subroots.index(s)], root) for d, (s, beside) in proofs.items()}


def test_single_requests_and_altered_records(spark):
    docs = table(spark, [(i, " ".join(words(i, 5)) + "\n", ) for i in range(40)] + [(90, None), (91, "")])  # one row stands twice
    digest = M.record_digest(F.col("doc_id"), F.col("text"))
    manifest = M.build_manifest(docs.select("doc_id", "source", "text", digest.alias("digest")), F.col("source"), F.col("doc_id"))
    asked = M.prove(manifest, manifest.leaves.where("record.doc_id IN (0, 7, 90)"))
    altered = M.record_digest(F.col("record.doc_id"), F.concat("record.text", F.lit(" ")))
    got = asked.select("record.doc_id", (M.fold_root(F.col("digest"), F.col("path")) == manifest.root).alias("whole"),
                       (M.fold_root(altered, F.col("path")) == manifest.root).alias("altered")).collect()
    assert sorted(map(tuple, got)) == [(0, True, False), (0, True, False), (7, True, False), (90, True, True)]  # null stays null


def test_records_never_run_together_and_no_records_have_no_root(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    digests = [r[0] for r in rows.select(M.record_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(digests)) == 5 and digests[4] == _sha("2:é0:")
    empty = M.build_manifest(rows.select("x", F.lit("").alias("digest")).limit(0), F.col("x"), F.col("x"))
    assert empty.root is None and M.prove(empty).count() == 0
