"""Merkle manifest of a document collection.

Every document is a leaf, every source a tree over its leaves by id, and the sources' roots form
a tree of their own. A level is one pivot: conditional aggregates spread the children of a
parent over the columns of its slots. All slots in a row give the parent's digest; all but one
are the siblings of that one. Siblings then flow back down, parent by parent, until each document
has all that its proof needs. Rows are joined by their place in the tree, never by source, so
a source with most of the documents spreads over tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm import tables
from tripflow.operators.relational import small_side

FANOUT = 16

_SLOTS = [f"slot{k}" for k in range(FANOUT)]
_NODE = ["tree", "position"]


def record_digest(*fields: Column | str) -> Column:
    """Lower-case hex SHA-256 of a record: its fields in turn, each as its length in bytes, a colon
    and its text, or a hyphen where it is null. No two records share what is hashed."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _positions(leaves: DataFrame) -> DataFrame:
    """Leaves by ``tree`` and ``rank`` with their ``position`` in the tree and its ``size``."""
    placed = tables.numbered(leaves, "manifest-leaves", "tree", "rank").withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("leaves").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("leaves").over(tree).alias("size"))
    return placed.join(small_side(starts), ["tree", "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("task", "place", "shift", "rank")


def _parents(nodes: DataFrame) -> DataFrame:
    """One row for each run of ``FANOUT`` neighbours, with a column for each of them."""
    slot = F.col("position") % FANOUT
    children = [F.max(F.when(slot == k, F.col("node"))).alias(name) for k, name in enumerate(_SLOTS)]
    parent = F.shiftright("position", FANOUT.bit_length() - 1).alias("position")
    rows = nodes.where("size > 1").groupBy("tree", parent, F.ceil(F.col("size") / FANOUT).alias("size")).agg(*children)
    return rows.withColumn("digest", F.sha2(F.concat_ws("", *[F.col(f"{s}.digest") for s in _SLOTS]), 256))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Leaves, then their parents, up to the level at which every tree has only its root."""
    levels = [leaves]
    nodes, most = leaves, leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(tables.stage(_parents(nodes), "manifest-level"))
        nodes, most = levels[-1].withColumn("node", F.struct("digest")), -(-most // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every root."""
    return tables.union([level.where("size = 1").select("tree", F.col("digest" if at else "node.digest").alias("digest"))
                         for at, level in enumerate(levels)])


def _children(parents: DataFrame, above: list[str]) -> DataFrame:
    """The children of ``parents``, each with the siblings before and after it put on top of its ``path``."""
    digests = F.array(*[F.col(f"{s}.digest") for s in _SLOTS])
    rows = parents.select("tree", "position", "path", *above, digests.alias("digests"), F.posexplode(F.array(*_SLOTS)).alias("slot", "node"))
    siblings = F.struct(F.concat_ws("", F.slice("digests", F.lit(1), F.col("slot"))).alias("before"),
                        F.concat_ws("", F.slice("digests", F.col("slot") + 2, F.lit(FANOUT))).alias("after"))
    return rows.where("node is not null").select("tree", (F.col("position") * FANOUT + F.col("slot")).alias("position"), "node",
                                                 F.concat(F.array(siblings), F.col("path")).alias("path"), *above)


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its ``path`` to the top, lowest siblings first, and the other columns of
    its tree's row in ``tops``, whose ``path`` goes on from the tree's root."""
    above = [c for c in tops.columns if c not in ("tree", "path")]
    down = None
    for level in reversed(levels[1:]):
        known = level.where("size = 1").join(tops, "tree")
        if down is not None:
            known = known.unionByName(level.where("size > 1").join(down.drop("node"), _NODE))
        down = _children(known, above)
    alone = levels[0].where("size = 1").join(tops, "tree").select("tree", "position", "node", "path", *above)
    return alone if down is None else down.unionByName(alone)


def prove(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves``, with a check of each received copy against it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the document's digest) and ``received`` (the digest
    of the copy to check; null stands for an equal one). The result has ``doc_id``, ``leaf``, its source's
    ``subroot``, the collection's ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (the root that follows from the received copy and these siblings) and
    ``verified`` (whether it is the root).

    A source's leaves lie in the order of id, digest and received digest; nulls come first. A null source is one
    of its own, before all others. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    # The prefix keeps the order of sources and parts a null one from all texts.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    node = F.struct(F.col("leaf").alias("digest"), "doc_id", "received")
    # Staged, so that the documents behind the digests are read once.
    leaves = tables.stage(leaves.select(source.alias("tree"), F.struct("doc_id", "leaf", "received").alias("rank"), node.alias("node")), "manifest-digests")
    trees = _levels(_positions(leaves))
    subroots = _tops(trees).select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.struct("digest", F.col("tree").alias("source")).alias("node"))
    top = _levels(_positions(subroots))
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    sources = _paths(top, _tops(top).select("tree", no_path.alias("path"), F.col("digest").alias("root")))
    sources = tables.stage(sources.select(F.col("node.source").alias("tree"), "path", F.col("node.digest").alias("subroot"), "root"), "manifest-sources")
    found = _paths(trees, sources)
    siblings = F.concat_ws("", F.transform("path", lambda p: F.concat(p.before, p.after)))
    folded = F.aggregate("path", F.coalesce("node.received", "node.digest"), lambda own, p: F.sha2(F.concat(p.before, own, p.after), 256))
    rows = found.select("node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
