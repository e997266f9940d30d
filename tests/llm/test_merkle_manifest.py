import hashlib

from pyspark.sql import functions as F

from tripflow.llm import merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of ``nodes`` and, for each of them, the siblings of every level as pairs around it."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    paths[leaf].append(("".join(nodes[run.start:own]), "".join(nodes[own + 1:run.stop])))
        members = [[leaf for own in run for leaf in members[own]] for run in runs]
        nodes = [sha("".join(nodes[run.start:run.stop])) for run in runs]
    return (nodes or [None])[0], paths


def expected(rows):
    sources = sorted({s for _, s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3] or "")) for s in sources]
    trees = [climb([r[2] for r in group]) for group in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for (doc, _, leaf, received), path in zip(group, paths):
            folded = received or leaf
            for before, after in path + top:
                folded = sha(before + folded + after)
            proof = sha("".join(b + a for b, a in path + top))
            found.append((doc, leaf, subroot, root, proof, folded, folded == root))
    return found


def prove(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string")
    return merkle_manifest.prove(leaves.withColumn("tree", F.lit("x")).withColumn("position", F.lit(1)))


def test_proofs_match_a_plain_tree(spark):
    sizes = {"web": 300, "böks": 17, "": 16, None: 1, "a": 2, "Z": 33}
    rows = [(i * 7 - 50, source, sha(f"{source}{i}"), sha("altered") if i % 5 == 0 else None) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "web", sha("no id"), None), (-50, "web", sha("web0"), None)]
    got = [tuple(r) for r in prove(spark, rows).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_small_collections(spark):
    one = [(1, None, sha("only"), None)]
    assert [tuple(r) for r in prove(spark, one).collect()] == expected(one)
    many_sources = [(i, f"s{i}", sha(str(i)), None) for i in range(40)]
    assert sorted(map(tuple, prove(spark, many_sources).collect())) == sorted(expected(many_sources))
    assert prove(spark, []).count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([(12, "é b", None)], "a int, b string, c string")
    assert row.select(merkle_manifest.record_digest("a", "b", "c")).first()[0] == sha("2:124:é b-")
