"""Mix document sources to target weights over output shards.

Each source's documents, in a random order, form one line of words, cut into blocks. A source's
target decides how many of its blocks the mix takes; past the end of the line it starts again, so
every document is taken at most twice. A tree then splits the quotas among the shards: each
node draws, for each source, how many blocks its left half gets, as if the blocks were dealt without
replacement (a multivariate hypergeometric draw). Quotas stay exact, and every shard is a fair
sample of the mix. The number of shards grows with the mix, so none outgrows a task. A shard takes the next blocks of each source's permutation and shuffles them.

Everything is DataFrame operations. Only sizes are needed to plan the mix; texts join at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm import tables
from tripflow.operators.relational import small_side
from tripflow.session import shuffle_partitions

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1024
# A shard holds about so many words at most; a small mix still has ``LEAST_SHARDS``.
SHARD_WORDS = 1 << 24
LEAST_SHARDS = 16

_WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source that one task puts in order.
_CELL_ROWS = 20_000
# A prime above all block numbers of a source: multiplying by it permutes them.
_STEP = 61_803_398_870_000_023
# Up to so many blocks are drawn one by one; the number drawn of more follows the normal
# distribution, which it then hardly differs from.
_ONE_BY_ONE = 4096
# Levels of the tree after which its nodes are spread over tasks.
_LEVELS = 10
_SEED = 17


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on its arguments only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(_SEED), *parts), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``source``, ``number``, ``source_size``, ``target`` for each source of ``sizes``.

    Sources are numbered by code point, null last, and take the weights in turn. They share
    ``share`` times all words by weight. No target exceeds ``max_repeats`` times its source; what is
    above goes to the other sources by weight until none is. That fills all sources to one level
    of words per weight, except those that end below it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("number", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    capped = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    capped = capped.withColumn("full_at", F.col("most") / F.col("weight"))
    # Sources that fill up first; the level is what the rest shares evenly.
    filled = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    lighter = F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = (F.sum("source_size").over(whole) * F.lit(share) - before) / (F.sum("weight").over(whole) - lighter)
    levels = capped.withColumn("level", level)
    # The first source that the level does not fill sets it for all that follow.
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(whole)
    target = F.least("most", F.coalesce(common["level"] * F.col("weight"), F.col("most")))
    return levels.select("source", "number", "source_size", target.alias("target"))


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """``shard``, ``quotas``: the blocks of each source that each shard gets.

    ``quotas`` is one row with the array ``quotas``. Each level of the tree halves the shards of
    every node. A node's left half takes its share of all blocks; each of them is drawn from those
    left, so a source's part follows the hypergeometric distribution. Sums are exact.
    """
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas")
    for level in range(1, (shards - 1).bit_length() + 1):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        half = F.floor(F.col("width") / 2).cast("int")
        nodes = nodes.withColumn("half", half).withColumn("total", total)
        nodes = nodes.withColumn("take", F.floor(F.col("total") * F.col("half") / F.col("width")))
        start = F.struct(F.array().cast("array<bigint>").alias("drawn"), F.col("take").alias("open"), F.col("total").alias("left"))
        nodes = nodes.withColumn("drawn", F.aggregate("quotas", start, _draw)["drawn"])
        left = F.struct("first", F.col("half").alias("width"), F.col("drawn").alias("quotas"))
        right = F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("width") - F.col("half")).alias("width"),
                         F.zip_with("quotas", "drawn", lambda q, d: q - d).alias("quotas"))
        halves = F.when(F.col("half") > 0, F.array(left, right)).otherwise(F.array(right))
        nodes = nodes.select(F.inline(halves))
        if level % _LEVELS == 0:
            nodes = nodes.repartition(shuffle_partitions(quotas.sparkSession), "first")
    return nodes.select(F.col("first").alias("shard"), "quotas")


def _draw(state: Column, quota: Column) -> Column:
    """``state`` after a node's left half drew its part of one source's ``quota`` blocks.

    ``left`` blocks of this and later sources remain for the ``open`` places of the half. The draw
    counts this source's blocks or those of later ones, whichever are fewer.
    """
    places, left = state["open"], state["left"]
    few = F.least(quota, left - quota)

    def deal(s: Column, i: Column) -> Column:
        hit = (_uniform("first", "width", s["left"], i) * s["left"] < s["open"]).cast("long")
        return F.struct((s["got"] + hit).alias("got"), (s["open"] - hit).alias("open"), (s["left"] - 1).alias("left"))

    start = F.struct(F.lit(0).cast("long").alias("got"), places.alias("open"), left.alias("left"))
    one_by_one = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(few, F.lit(1).cast("long"))), start,
                             lambda s, i: F.when(few == 0, s).otherwise(deal(s, i)))["got"]
    share = places / F.greatest(left, F.lit(1))
    spread = F.sqrt(few * share * (1 - share) * (left - few) / F.greatest(left - 1, F.lit(1)))
    normal = F.sqrt(-2 * F.log(1 - _uniform("first", "width", left, F.lit(-1)))) * F.cos(2 * F.pi() * _uniform("first", "width", left, F.lit(-2)))
    at_once = F.round(few * share + spread * normal).cast("long")
    at_once = F.greatest(F.least(at_once, few, places), places - (left - few), F.lit(0).cast("long"))
    drawn = F.when(few > _ONE_BY_ONE, at_once).otherwise(one_by_one)
    own = F.transform(F.array(drawn), lambda n: F.when(few == quota, n).otherwise(places - n))
    return F.transform(own, lambda n: F.struct(F.array_append(state["drawn"], n).alias("drawn"), (places - n).alias("open"),
                                               (left - quota).alias("left")))[0]


def _on_line(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``start``, each document's place on its source's line of words.

    Documents lie in the order of a hash. A source is cut into cells of hash ranges, so that a large
    one spreads over tasks; the cells' sums give each cell its start.
    """
    cells = sizes.count() // _CELL_ROWS + 1
    placed = sizes.withColumn("place", _uniform("doc_id", "size")).withColumn("cell", F.floor(F.col("place") * cells))
    order = Window.partitionBy("number", "cell").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("inside", F.coalesce(F.sum("size").over(order), F.lit(0)))
    earlier = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("number", "cell").agg(F.sum("size").alias("words"))
    starts = sums.select("number", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    return inside.join(starts, ["number", "cell"]).withColumn("start", F.col("before") + F.col("inside")).drop("place", "cell", "inside", "before")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The sizes and targets of documents, and what the mix takes of them.

    ``docs`` has ``row`` (unique), ``doc_id``, ``text`` and ``source``. The first result has every
    ``row`` with ``doc_id``, ``size`` (words; 0 for a null text), ``source``, ``source_size`` and
    ``target``. The second has ``shard``, ``position`` in the shard, ``row`` and ``words``: documents
    are taken whole but for the one that reaches its source's target. A document belongs to the
    block in which it begins. Those without words are never taken. Without ``shards`` their number
    follows from the words of the mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sizes = tables.stage(docs.select("row", "doc_id", "source", words.alias("size")), "sizes")
    targets = tables.stage(source_targets(sizes, weights, share, max_repeats), "targets")
    known = sizes.join(small_side(targets.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    listed = tables.stage(_on_line(known), "line")

    # Blocks of a source: ``quota`` of them hold its target, the last one less than the others.
    quota = F.ceil(F.col("target") / block_words).cast("long")
    quotas = targets.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", quota.alias("quota")))), lambda s: s.quota).alias("quotas"))
    if shards is None:
        shards = max(LEAST_SHARDS, math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / SHARD_WORDS))
    tree = tables.stage(split_quotas(quotas, shards).select("shard", F.posexplode("quotas").alias("number", "quota")), "quotas")
    upto = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = tree.withColumn("from", F.coalesce(F.sum("quota").over(upto), F.lit(0))).where("quota > 0")
    slots = slots.select("shard", "number", F.explode(F.sequence("from", F.col("from") + F.col("quota") - 1)).alias("slot"))

    lap = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    laps = listed.where("size > 0").select("row", "number", "size", quota.alias("quota"), F.round("target").cast("long").alias("most"),
                                           "start", "source_size", lap.alias("lap"))
    laps = laps.withColumn("begin", F.col("start") + F.col("lap") * F.col("source_size")).where("begin < most")
    block = F.floor(F.col("begin") / block_words).cast("decimal(19,0)")
    slot = F.pmod(block * F.lit(_STEP).cast("decimal(18,0)"), F.col("quota").cast("decimal(19,0)")).cast("long")
    taken = laps.select("row", "number", "lap", slot.alias("slot"), F.least("size", F.col("most") - F.col("begin")).alias("words"))
    local = Window.partitionBy("shard").orderBy(_uniform("row", "lap"), "row", "lap")
    dealt = taken.join(slots, ["number", "slot"])
    return listed, dealt.select("shard", F.row_number().over(local).alias("position"), "row", "words")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with the target of its source."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text", "source")
    listed, pieces = mix(docs.withColumn("row", F.monotonically_increasing_id()))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return listed.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` with ``shard``, ``position`` in it and ``words``.

    A document that the mix repeats has a row for each time. The one that reaches its source's target is
    taken whole if that ends nearer to the target than leaving it out. Columns of ``docs`` with the
    name of a new one are replaced.
    """
    kept = [c for c in docs.columns if c not in ("row", "shard", "position", "words")]
    docs = tables.stage(docs.select(*kept).withColumn("row", F.monotonically_increasing_id()), "corpus")
    listed, pieces = mix(docs)
    whole = pieces.join(listed.select("row", F.col("size").alias("all_words")), "row").where(2 * F.col("words") >= F.col("all_words"))
    return whole.select("row", "shard", "position", F.col("all_words").alias("words")).join(docs, "row").select(*kept, "shard", "position", "words")
