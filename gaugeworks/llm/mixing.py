"""Mix sources to target weights, spread over output shards.

Each source's documents are laid end to end in a random but repeatable order and
cut into equal blocks of words; its target says how many blocks the mix takes.
A splitting tree deals the blocks out: at each node the sources' remaining block
counts are divided between two halves by a draw without replacement (a
multivariate hypergeometric draw), so every shard gets the same number of blocks
and, up to chance, the same mixture.  A shard then shuffles its own documents.
Everything is made of built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored
from gaugeworks.llm.words import word_count

WEIGHTS = (5, 2, 1)
# Documents of one source are numbered in this many slices, so that no task sorts a whole source.
SLICES = 4096
# A shard holds about so many words, or fewer in a mix of less than SHARDS of them.
SHARD_WORDS, SHARDS = 2**26, 64


def source_targets(sizes: DataFrame, share: float, most: float, weights=WEIGHTS) -> DataFrame:
    """Words to take per source.

    Sources in order of their name, NULL last, get the weights in turn.  A
    target is ``weight * level``, but at most ``most`` times the source's size,
    with the level chosen so that the targets add up to ``share`` of all words.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.select("source", "source_size", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double").alias("weight"))
    cap = most * F.col("source_size")
    # From the source that reaches its cap first: the level if all before it are capped.
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / rest)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.coalesce(F.least(cap, open_level * F.col("weight")), cap).alias("target"))


def deal_blocks(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal ``blocks`` of each source to ``2**levels`` shards by a splitting tree.

    A node's blocks, in random order, go to its left half up to the half's
    capacity: each source's count there is a multivariate hypergeometric draw.
    The number of blocks is set by the caller and does not grow with the corpus.
    """
    dealt = quotas.select("source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"), "source", "block"))
        half = F.ceil(F.count("*").over(node) / 2)
        dealt = dealt.select("source", "block", (2 * F.col("shard") + (drawn > half).cast("int")).alias("shard"))
    return dealt


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                share: float = 1.5, most: float = 2.0, shards: int | None = None, blocks_per_shard: int = 64, seed: int = 7,
                carry: str | None = None) -> DataFrame:
    """Say how much of each document the mix takes, and where its copies go.

    Returns, per row of ``docs``: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (both of its source), ``taken`` in words with
    repeats counted, and ``copies``: an array of (shard, place, words), one entry
    for each time the document is taken, where ``place`` orders a shard's
    documents.  Only the last document of a source's last pass may be taken in
    part.  With ``carry``, a column of that name holds the whole row.  Without
    ``shards``, their number follows the size of the mix.  The same rows and seed give
    the same mix.  A NULL text has size 0 and
    is not taken; NULL is a source of its own; repeated rows are taken one by one.
    """
    measured = [docs[doc_id].alias("doc_id"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
                F.xxhash64(F.lit(seed), docs[doc_id], docs[text]).alias("draw")]
    sizes = stored(docs.select(*measured), "mix-sizes")
    if shards is None:
        words = share * (sizes.agg(F.sum("size")).first()[0] or 0)
        shards = max(SHARDS, 2 ** math.ceil(math.log2(words / SHARD_WORDS + 1)))
    targets = source_targets(sizes, share, most)
    words_per_block = F.greatest(F.ceil(F.sum("target").over(Window.partitionBy()) / (shards * blocks_per_shard)), F.lit(1))
    targets = stored(targets.withColumn("block_words", words_per_block), "mix-targets")
    quotas = targets.where("target >= 1").select("source", F.ceil(F.round("target") / F.col("block_words")).cast("int").alias("blocks"))
    dealt = deal_blocks(quotas, (shards - 1).bit_length(), seed)
    dealt = dealt.groupBy(F.col("source").alias("dealt_source")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "shard"))), lambda b: b.shard).alias("shard_of"))

    # Where each document lies in its source: slices add up first, then documents within a slice.
    held = docs.select(*measured, F.struct(*(docs[c] for c in docs.columns)).alias(carry)) if carry else sizes
    sliced = held.withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    slices = sliced.groupBy(F.col("source").alias("of"), F.col("slice").alias("slice_no")).agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("of").orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_from", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(slices, placed.source.eqNullSafe(slices.of) & (placed.slice == slices.slice_no))

    per_source = targets.join(dealt, targets.source.eqNullSafe(dealt.dealt_source), "left").select(
        F.col("source").alias("target_source"), "source_size", "target", "block_words", "shard_of")
    rows = placed.join(per_source, placed.source.eqNullSafe(per_source.target_source))
    start = F.col("slice_from") + F.col("inside")
    copy = lambda k: F.struct(
        F.get("shard_of", F.floor((k * F.col("source_size") + start) / F.col("block_words")).cast("int")).alias("shard"),
        F.xxhash64(F.lit(seed), k, "draw").alias("place"),
        F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - k * F.col("source_size") - start)).alias("words"))
    passes = F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)
    copies = F.filter(F.transform(passes, copy), lambda c: c.words > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c.words)
    return rows.withColumn("copies", copies).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "copies", *([carry] if carry else []))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, one for each time they are taken, shard by shard.

    Takes the options of ``mix_sources``.  A text is never cut: a copy taken in part
    counts if at least half of it is.  Rows travel whole, so ids needn't be unique or set.
    """
    taken = mix_sources(docs, carry="row", **options).select("size", "row", F.explode("copies").alias("copy")).where(2 * F.col("copy.words") >= F.col("size"))
    return taken.repartition("copy.shard").sortWithinPartitions("copy.shard", "copy.place").select(*(F.col("row")[c].alias(c) for c in docs.columns))
