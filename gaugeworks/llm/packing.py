"""Pack documents of like length into batches with the least padding.

Sequences in a batch are padded to a common length.  Dynamic programming over the
histogram of all lengths places the boundaries of the length buckets where the
total padding is smallest; within a bucket, documents fill batches up to a budget
of padded tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gaugeworks.session import ship_package

# How byte-level BPE vocabularies of this kind cut a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_PER_SLICE = 100_000


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=table, special_tokens={})


def token_counter(spark: SparkSession, vocabulary: str):
    """A column function counting a text's tokens by a ``.tiktoken`` vocabulary file; NULL counts 0.

    The driver reads the file and shares it, so executors need no copy.
    """
    ship_package(spark)
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(LongType())
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoding(ranks.value).encode_ordinary
        for batch in texts:
            yield pd.Series([len(encode(t or "")) for t in batch], dtype="int64")

    return count


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths, out of the ascending ``lengths``, that need the fewest padded tokens."""
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost, choice = np.where(np.arange(n + 1) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, n)):
        # Last bucket over bins i..j-1, all padded to lengths[j-1]; i = j leaves a bucket empty.
        spent = cost[:, None] + np.where(np.arange(n + 1)[:, None] <= np.arange(n + 1),
                                         (before - before[:, None]) * np.concatenate([[0], lengths]), np.inf)
        choice.append(spent.argmin(axis=0))
        cost = spent.min(axis=0)
    found, j = set(), n
    for first in reversed(choice):
        if first[j] < j:
            found.add(int(lengths[j - 1]))
        j = first[j]
    return sorted(found)


def pack_by_length(rows: DataFrame, length: str = "n_tokens", key: str = "doc_id", buckets: int = 16, budget: int = 65_536, seed: int = 7) -> DataFrame:
    """Add ``bucket``, ``padded_length`` and ``batch`` to each row.

    ``padded_length`` is what the sequence is padded to; a batch's padded lengths
    add up to ``budget`` at most, except that a longer document is a batch by
    itself.  Nothing is cut or dropped: rows with a NULL or zero length belong to
    no batch and get NULLs.  Repeated rows are packed one by one.  ``length``
    is read twice, so it should be stored unless it is cheap.
    """
    # Lengths are grouped to within 1/32, which bounds the histogram whatever the corpus.
    n = rows[length]
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(n)) - 5, F.lit(0)))
    seen = rows.where(n > 0).groupBy(F.ceil(n / step) * step).agg(F.max(n).alias("longest"), F.count("*").alias("n")).collect()
    seen = sorted((r.longest, r.n) for r in seen)
    lengths, counts = np.array(seen, np.int64).reshape(-1, 2).T
    ends = best_boundaries(lengths, counts, buckets) if len(seen) else []
    held = np.diff(np.searchsorted(lengths, ends, side="right"), prepend=0)
    totals = [int(part.sum()) for part in np.split(counts, np.cumsum(held)[:-1])] if ends else []
    slices = F.array(*(F.lit(t // ROWS_PER_SLICE + 1) for t in totals)) if ends else F.array(F.lit(1))

    end = F.array(*map(F.lit, ends)).cast("array<long>")
    bucket = F.when(n > 0, F.size(F.filter(end, lambda e: e < n)))
    placed = rows.withColumn("bucket", bucket).withColumn("padded_length", F.get(end, "bucket"))
    # A large bucket is numbered in slices, so that no task sorts it whole.
    draw = F.xxhash64(F.lit(seed), key)
    part = F.pmod(draw, F.get(slices, "bucket"))
    place = F.row_number().over(Window.partitionBy("bucket", part).orderBy(draw, key)) - 1
    batch = F.floor(place / F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1)))
    return placed.withColumn("batch", F.when(F.col("bucket").isNotNull(), F.concat_ws("-", "bucket", part, batch)))
