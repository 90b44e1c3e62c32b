"""Find near-duplicate documents with b-bit MinHash.

A document is the set of its five-word shingles.  256 hash functions each keep
their smallest value over the set.  Groups of five minima form bands; documents
that agree in a band are candidates.  Of every minimum only the two lowest bits
are kept for comparing: packed into bit planes, the share of equal values is a
count of bits, from which chance agreement is subtracted.

Texts that are equal word for word are one node from the start.  All documents
of a band's bucket are compared with its first one, and those unlike it with the
whole bucket.  Candidates with enough estimated similarity join into families,
and within a family the links are confirmed on the full sets, in blocks if it has
thousands of members.  Pairs are never written out: each comparison returns one row
per document at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.families import join_groups, linked_groups
from gaugeworks.llm.graph import components, thinned
from gaugeworks.llm.storage import stored
from gaugeworks.llm.words import Vocabulary, mixed, order_key, text_chunks, window_hashes
from gaugeworks.session import ship_package

SHINGLE = 5
LINK_PERCENT = 75
HASHES, BAND_ROWS = 256, 5
BANDS = HASHES // BAND_ROWS  # a pair at 75 % shares no band once in a million
# Two documents linked at 75 % differ by at most 25 % in their distance to a third.  So whoever is
# linked to a document SETTLED close to the bucket's first one is itself FAMILY_SIMILARITY close to that,
# with room for the estimate's standard error of 0.03 to 0.04, and both are in its family.
FAMILY_SIMILARITY, SETTLED = 0.5, 0.9
PAIR_SIMILARITY = 0.6  # enough for two documents compared directly
PART = 8192  # documents of a bucket on either side of one comparison
CHUNK_BYTES = 2_000_000

_seeds = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTOR = (_seeds[:HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFT = (_seeds[HASHES:] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The distinct shingles of each word list, as sorted 64-bit hashes."""
    vocabulary = Vocabulary()
    codes = [vocabulary.encode(t) for t in texts]
    hashes = vocabulary.hashes()
    return [np.unique(mixed(window_hashes(hashes[c], min(SHINGLE, len(c))) + np.uint64(min(SHINGLE, len(c)))))
            if len(c) else np.empty(0, np.uint64) for c in codes]


def _minima(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 256):
        np.minimum(least, (x[i:i + 256, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return least


_SIGNED = "doc long, row long, digest binary, n_shingles long, bands array<long>, planes array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_chunks(batches, CHUNK_BYTES):
        texts = [text.lower().split() for *_, text in docs]  # bytes: only A-Z change
        sets = shingle_sets(texts)
        minima = np.stack([_minima(s) for s in sets])
        rows = mixed(minima[:, :BANDS * BAND_ROWS].astype(np.uint64) + _seeds[:BANDS * BAND_ROWS])
        factors = np.array([3, 5, 7, 11, 13], np.uint64)
        bands = mixed((rows.reshape(len(docs), BANDS, BAND_ROWS) * factors).sum(axis=2)).view(np.int64)
        low = mixed(minima.astype(np.uint64))
        planes = np.concatenate([np.packbits((low >> np.uint64(b)).astype(np.uint8) & 1, axis=1) for b in (0, 1)], axis=1).view(np.int64)
        lists = lambda m: pa.ListArray.from_arrays(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32), np.ascontiguousarray(m).ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, *_ in docs], pa.int64()), pa.array([r for _, r, _ in docs], pa.int64()),
             pa.array([hashlib.blake2b(b" ".join(t), digest_size=16).digest() for t in texts], pa.binary()),
             pa.array([len(s) for s in sets], pa.int64()), lists(bands), lists(planes)],
            ["doc", "row", "digest", "n_shingles", "bands", "planes"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: equal two-bit values, less the quarter equal by chance."""
    longs = HASHES // 64
    differ = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))).bitwiseOR(
        F.get(a, F.lit(i + longs)).bitwiseXOR(F.get(b, F.lit(i + longs))))) for i in range(longs))
    return ((1 - differ / HASHES) - 0.25) / 0.75


def _alike(nodes: np.ndarray, planes: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each document that stands apart with those like it; returns each node and one of its family."""
    nodes, at = np.unique(nodes, return_inverse=True)
    label = np.arange(len(nodes))
    stock, stock_planes = at[~apart], planes[~apart]
    half = planes.shape[1] // 2
    most = HASHES * 0.75 * (1 - PAIR_SIMILARITY)  # hashes that may differ
    for i in np.flatnonzero(apart):
        own = label[at[i]]
        if (label[stock] == own).all():
            continue
        differ = stock_planes ^ planes[i]
        near = stock[np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1) <= most]
        joined = np.unique(np.append(label[near], own))
        # The smallest stands for the family, so most of a family's buckets return the same pairs.
        label[np.isin(label, joined)] = joined[0]
    return nodes, nodes[label]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for _, group in groupby(rows, itemgetter(0, 1, 2)):
        _, _, _, nodes, planes, apart = zip(*group)
        a, b = _alike(np.array(nodes, np.int64), np.array(planes, np.int64).view(np.uint64), np.array(apart))
        yield pa.RecordBatch.from_arrays([a[a != b], b[a != b]], ["a", "b"])


def _alike_in_buckets(met: DataFrame) -> DataFrame:
    """Pairs (a, b) that join the documents unlike their bucket's first one with others of the bucket.

    ``met`` has the similarity to the first one.  Large buckets are split into
    parts, and every part meets all documents that stand apart.
    """
    entries = met.where(F.col("similarity") < SETTLED).select(
        "node", "planes", (F.col("similarity") < FAMILY_SIMILARITY).alias("apart"), F.explode("bands").alias("band"))
    parts = lambda n: F.ceil(n / PART).cast("int")
    sizes = entries.groupBy("band").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart")).where("n > 1 and n_apart > 0")
    entries = entries.join(sizes.select("band", parts(F.col("n")).alias("parts"), parts(F.col("n_apart")).alias("apart_parts")), "band")
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    # A document that stands apart is on both sides.
    sides = F.transform(every("apart_parts"), lambda i: F.struct(own("parts").alias("part"), i.alias("apart_part"), F.lit(False).alias("apart")))
    asking = F.transform(every("parts"), lambda i: F.struct(i.alias("part"), own("apart_parts").alias("apart_part"), F.lit(True).alias("apart")))
    placed = entries.select("band", "node", "planes", F.explode(F.when(F.col("apart"), F.concat(sides, asking)).otherwise(sides)).alias("at"))
    keys = ("band", "part", "apart_part")
    return (placed.select("band", "at.part", "at.apart_part", "node", "planes", "at.apart")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compared, "a long, b long"))


def alike_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that join all candidates with enough estimated similarity into families."""
    # One order for all buckets: a group's buckets then mostly share their first document, which keeps the pairs few.
    bucket = Window.partitionBy("band").orderBy(F.xxhash64("node"), "node").rowsBetween(Window.unboundedPreceding, 0)
    met = nodes.select("node", F.explode("bands").alias("band")).withColumn("pivot", F.first("node").over(bucket))
    pairs = met.where("node != pivot").groupBy("node", "pivot").agg(F.collect_list("band").alias("bands"))
    planes, others = nodes.select("node", "planes"), nodes.select(F.col("node").alias("pivot"), F.col("planes").alias("pivot_planes"))
    similarity = estimated_similarity(F.col("planes"), F.col("pivot_planes"))
    unsettled = lambda c: F.when(F.col("similarity") < SETTLED, F.col(c)).alias(c)
    compared = stored(pairs.join(planes, "node").join(others, "pivot").withColumn("similarity", similarity)
                      .select("node", "pivot", "similarity", unsettled("bands"), unsettled("planes")), "compared")
    alike = compared.where(F.col("similarity") >= FAMILY_SIMILARITY).select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    return alike.union(_alike_in_buckets(compared))


def join_by_overlap(texts: list[bytes], groups: np.ndarray, asks: np.ndarray) -> None:
    """Join the groups of texts whose full sets overlap enough; all pairs are compared at once."""
    sets = shingle_sets([t.lower().split() for t in texts])
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[which] > 1
    number = np.cumsum(times > 1) - 1
    of, which = of[shared], number[which[shared]]
    by = np.argsort(which, kind="stable")
    of, which = of[by], which[by]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for lo in range(0, int(which[-1]) + 1 if len(which) else 0, width):
        a, b = np.searchsorted(which, (lo, lo + width))
        has = np.zeros((len(sets), min(width, int(which[-1]) + 1 - lo)), np.float32)
        has[of[a:b], which[a:b] - lo] = 1
        common += has @ has.T
    links = (100 + LINK_PERCENT) * common >= LINK_PERCENT * (sizes[:, None] + sizes)
    for row in links:
        join_groups(groups, row)


def _row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Tells rows apart that share an id or have none."""
    return F.xxhash64(order_key(docs[doc_id]), docs[text].cast("binary"))


def _grouped(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``near_duplicate_groups`` with the key of each row."""
    ship_package(docs.sparkSession)
    texts = docs.select(order_key(docs[doc_id]).alias("doc"), _row_key(docs, doc_id, text).alias("row"), docs[text].cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, _SIGNED), "signatures")
    # One node per distinct text, named by the key of its first row; equal texts have equal signatures.
    nodes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc", "row")).alias("first"), F.first("bands").alias("bands"), F.first("planes").alias("planes")).select(
        "digest", F.col("first.row").alias("node"), "first", "bands", "planes"), "distinct-texts")

    families = components(thinned(alike_pairs(nodes)))

    sizes = signed.groupBy("row").agg(F.first("n_shingles").alias("n_shingles"))
    members = families.select("node", F.col("node").alias("row"), F.col("component").alias("family")).join(sizes, "row")
    linked = linked_groups(members, texts.select("row", "text"), join_by_overlap)
    # A group is named by its smallest id, and its first row is the one to keep.
    linked = linked.join(nodes.select("node", "first"), "node")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    linked = linked.join(heads, "component").select("node", "head")

    rows = signed.select("doc", "row", "digest", "n_shingles").join(nodes.select("digest", "node", "first"), "digest", "left").join(linked, "node", "left")
    back = lambda c: F.nullif(c, F.lit(-(2**63)))
    rows = rows.withColumn("head", F.coalesce("head", "first", F.struct("doc", "row")))
    return rows.select(back(F.col("doc")).alias("doc_id"), "n_shingles", back(F.col("head.doc")).alias("component_id"),
                       (F.col("row") == F.col("head.row")).alias("kept"), "row")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by 75 % and more.

    Returns, per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, its own included) and ``kept`` (whether it is the
    group's first row, by id).  Letters A-Z compare as lower case.  A text of fewer
    than five words is one shingle; NULL and blank texts have none and link with
    nothing.  Rows are told apart by id and text, so different texts that share an
    id, or have none, are documents of their own.  A NULL id counts as the smallest.
    """
    return _grouped(docs, doc_id, text).drop("row")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the first row of each group; of rows that repeat both id and text, one."""
    key = "row of near duplicates"  # free of the table's own names
    kept = _grouped(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("row").alias("kept_row"))
    keyed = docs.withColumn(key, _row_key(docs, doc_id, text))
    same = keyed[doc_id].eqNullSafe(kept.kept_id) & (keyed[key] == kept.kept_row)
    return keyed.join(kept, same, "left_semi").dropDuplicates([doc_id, key]).drop(key)
