"""Confirm links within families of candidates, however large a family is.

A family that is too large for one task is split into blocks.  A few of its
members, the pivots, go to every block, so blocks of true copies join at once.
Only members still outside their family's largest group are then compared with the
whole family.  So what is sent around grows with the family, not with its square,
unless most of its members turn out not to belong together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.graph import components
from gaugeworks.llm.storage import stored

BLOCK = 1024  # members of a family in one task
BLOCK_SHINGLES = 500_000  # and their shingles in all
PIVOTS = 8
FILTER_WORDS = 2**18  # 64-bit words of the table that tells family members' texts from others

# Takes texts, the group of each and which of them to compare with all others; gives groups
# with a link between them the same number, in place.
Compare = Callable[[list[bytes], np.ndarray, np.ndarray], None]


def join_groups(groups: np.ndarray, which: np.ndarray) -> None:
    """Give all groups met in ``which`` their smallest number."""
    met = np.unique(groups[which])
    if len(met) > 1:
        groups[np.isin(groups, met)] = met[0]


def likely_members(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts (row, text) of the given rows, and few others.

    The rows' hashes set bits in a table of fixed size, which every task gets;
    texts whose bit is not set stay out of the shuffle that follows.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(64 * FILTER_WORDS))
    at = {"word": F.shiftright(place, 6), "bit": place.bitwiseAND(63).cast("int")}
    table = rows.select("row").withColumns(at).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return texts.withColumns(at).join(F.broadcast(table), "word").where(F.getbit("bits", F.col("bit")) == 1).select("row", "text")


def _compared(compare: Compare, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((*keys, text.as_py()) for b in batches for *keys, text in zip(*(c.to_pylist() for c in b.columns[:6]), b.column(6)))
    for _, held in groupby(rows, itemgetter(0, 1, 2)):
        found = {}  # a member that asks may also be among those asked
        for *_, node, group, asks, text in held:
            found[node] = (group, asks or node in found and found[node][1], text)
        old, asks, texts = zip(*found.values())
        names, groups = np.unique(np.array(old, np.int64), return_inverse=True)
        before = groups.copy()
        compare(list(texts), groups, np.array(asks))
        pairs = np.unique(np.stack([before, groups])[:, before != groups], axis=1)
        yield pa.RecordBatch.from_arrays([names[pairs[0]], names[pairs[1]]], ["a", "b"])


def _links(placed: DataFrame, compare: Compare) -> DataFrame:
    keys = ("family", "part", "asking_part")
    return (placed.select(*keys, "node", "grouped", "asks", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(partial(_compared, compare), "a long, b long"))


def _parts(members: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(members / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _own(parts: str) -> Column:
    return F.pmod(F.xxhash64("node"), parts).cast("int")


def _every(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def linked_groups(members: DataFrame, texts: DataFrame, compare: Compare) -> DataFrame:
    """The smallest node that each node reaches over links confirmed by ``compare``, as (node, component).

    ``members`` has ``family``, ``node``, ``row`` (of its text) and ``n_shingles``;
    ``texts`` has ``row`` and ``text``.  Nodes without a link may be missing.
    """
    pivots = F.array_distinct(F.array(*(F.min(F.struct(F.xxhash64("node", F.lit(i)), "node")).node for i in range(PIVOTS))))
    families = members.groupBy("family").agg(_parts(F.count("*"), F.sum("n_shingles")).alias("parts"), pivots.alias("pivots"))
    members = members.join(families, "family")  # before the texts, as one family may hold most of them
    members = stored(members.join(likely_members(texts, members), "row"), "family-texts")
    blocks = F.when(F.array_contains("pivots", F.col("node")), _every("parts")).otherwise(F.array(_own("parts")))
    near = stored(_links(members.select("family", F.explode(blocks).alias("part"), F.lit(0).alias("asking_part"), "node",
                                        F.col("node").alias("grouped"), F.lit(True).alias("asks"), "text"), compare), "block-links")
    first = components(near)

    grouped = (members.where("parts > 1").select("family", "node", "n_shingles", "parts").join(first, "node", "left")
               .withColumn("grouped", F.coalesce("component", "node")))
    sizes = grouped.groupBy("family", "grouped").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("n_shingles"))
    largest = F.max(F.struct("n", "grouped"))
    split = sizes.groupBy("family").agg(largest.grouped.alias("main"), _parts(F.sum("n") - largest.n, F.sum("n_shingles")).alias("most_parts"),
                                        (F.sum("n") - largest.n).alias("apart")).where("apart > 0")
    split = stored(split.select("family", "main", F.least("most_parts", F.greatest(F.lit(1), F.col("apart"))).cast("int").alias("asking_parts")), "split-families")
    if split.isEmpty():
        return first
    # A split family fills a block at least, so there are few; the texts of all others stay where they are.
    held = members.join(F.broadcast(split.select("family")), "family", "left_semi").select("node", "parts", "text")
    grouped = grouped.select("family", "node", "grouped").join(split, "family").join(held, "node")
    asked = F.transform(_every("asking_parts"), lambda i: F.struct(_own("parts").alias("part"), i.alias("asking_part"), F.lit(False).alias("asks")))
    asking = F.transform(_every("parts"), lambda i: F.struct(i.alias("part"), _own("asking_parts").alias("asking_part"), F.lit(True).alias("asks")))
    sides = F.when(F.col("grouped") == F.col("main"), asked).otherwise(F.concat(asked, asking))
    far = _links(grouped.select("family", "node", "grouped", "text", F.explode(sides).alias("at")).select("*", "at.*"), compare)
    return components(near.union(far))
