import hashlib

from pyspark.sql import functions as F

from parley.llm import manifest
from tests.llm.rows import documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    """The top digest of one tree, and per leaf the neighbours in each run on the way up."""
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 16):
            run = nodes[first : first + 16]
            digests = [digest for digest, _ in run]
            for at, (_, below) in enumerate(run):
                for k in below:
                    proofs[k].append(("".join(digests[:at]), "".join(digests[at + 1 :])))
            above.append((sha("".join(digests)), [k for _, below in run for k in below]))
        nodes = above
    return nodes[0][0], proofs


def expected(rows):
    """Sorted (doc_id, leaf, subroot, root, proof) of rows (doc_id, text, source)."""
    groups = {}
    for doc_id, text, source in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, record(doc_id, text), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(groups[n], key=lambda g: g[:3])]) for n in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(doc_id), leaf, subroot, root, proof + top)
        for name, (subroot, proofs), top in zip(names, trees, tops)
        for (_, _, leaf, doc_id), proof in zip(sorted(groups[name], key=lambda g: g[:3]), proofs)
    )


def built(frame):
    rows = manifest.manifest(frame, manifest.record_digest("doc_id", "text"), "doc_id", "source", ["doc_id"])
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(run) for run in r.proof]) for r in rows.collect())


def test_groups_of_every_height_equal_a_plain_tree(spark):
    # 1, 16, 17, 257 and 4,097 rows: no run, one full run, a last run of one row, a second and a third tier.
    sizes = {"one": 1, "full": 16, "left over": 17, "é": 257, "large": 4097, None: 3}
    rows = [(1000 * k + n, f"text {n % 50}", name) for k, (name, size) in enumerate(sizes.items()) for n in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    assert built(frame) == expected(rows)


def test_more_groups_than_a_block(spark):
    rows = [(n, "same", f"host {n % 300}") for n in range(600)]
    assert built(spark.createDataFrame(rows, "doc_id long, text string, source string")) == expected(rows)


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [(None, "a", "s"), (None, "b", "s"), (1, None, "s"), (1, "", "s"), (2, "x", ""), (2, "x", ""), (3, "long" * 200_000, None)]
    assert built(spark.createDataFrame(rows, "doc_id long, text string, source string")) == expected(rows)


def test_a_proof_holds_only_for_its_record(spark):
    frame = documents(spark, [f"Text {k}" for k in range(100)])
    for name in ("tree", "rank", "size", "digest", "below", "block", "order", "root", "proof"):
        frame = frame.withColumn(name, F.lit("clash"))
    rows = manifest.manifest(frame, manifest.record_digest("text"), "doc_id", "source", frame.columns).cache()
    assert set(rows.columns) == {*frame.columns, *manifest.RESULTS}
    assert rows.filter("tree = 'clash' AND below = 'clash' AND root != 'clash'").count() == 100
    assert rows.filter(manifest.folded_root("leaf", "proof") == F.col("root")).count() == 100
    assert rows.filter(manifest.folded_root(manifest.record_digest(F.lower("text")), "proof") == F.col("root")).count() == 0


def test_no_records(spark):
    assert built(documents(spark, [])) == []
