"""Remove passages that an earlier document, or the same one further up, already has.

Every window of ``window`` consecutive words is compared with every other one in
the corpus.  Sending each window by itself would copy the text ``window`` times;
instead, neighbouring windows that share a minimiser (the smallest hash of their
three-word runs) travel together as one packed string, three times the text in
all.  Equal windows have equal minimisers, so they meet in one bucket, where
sorting finds the repeats.  Repeats within one stretch of input are settled
before the shuffle: a passage that every document has reaches its bucket once
per stretch and not once per document.

The number of buckets follows the size of the texts, so that a task's memory
does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.llm.words import Vocabulary, mixed, order_key, text_chunks, window_hashes
from gaugeworks.session import ship_package

STRETCH_BYTES = 28_000_000
BUCKET_BYTES = 32_000_000  # text per bucket, before windows are repeated at the edges of runs
GRAM = 3
BLOCK = 1 << 20  # windows hashed at once


class Runs(NamedTuple):
    """Runs of neighbouring windows: document, its text's hash, first window, number of windows."""

    doc: np.ndarray
    text: np.ndarray
    start: np.ndarray
    n: np.ndarray

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window its run, its place in the run, and where its words begin among all runs' words."""
        run = np.repeat(np.arange(len(self.n), dtype=np.int32), self.n)
        place = np.arange(len(run), dtype=np.int32) - (np.cumsum(self.n) - self.n).astype(np.int32)[run]
        words = self.n + window - 1
        return run, place, place + (np.cumsum(words) - words).astype(np.int32)[run]

    def pick(self, run: np.ndarray, first: np.ndarray, n: np.ndarray) -> Runs:
        return Runs(self.doc[run], self.text[run], self.start[run] + first, n)


def _hashed(codes: np.ndarray, hashes: np.ndarray, width: int, kind: type = np.uint64) -> np.ndarray:
    """A hash of each run of ``width`` words, worked out block by block to save memory.

    A smaller ``kind`` keeps the lower bits.
    """
    out = np.empty(max(len(codes) - width + 1, 0), kind)
    for lo in range(0, len(out), BLOCK):
        out[lo:lo + BLOCK] = window_hashes(hashes[codes[lo:lo + BLOCK + width - 1]], width)
    return out


def _met_again(h: np.ndarray) -> np.ndarray:
    """Where the values stand that occur more than once."""
    ordered = np.sort(h)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    found = np.zeros(len(h), bool)
    for lo in range(0, len(h) if len(again) else 0, BLOCK):
        part = h[lo:lo + BLOCK]
        found[lo:lo + BLOCK] = again[np.minimum(np.searchsorted(again, part), len(again) - 1)] == part
    return np.flatnonzero(found)


def _repeated(runs: Runs, codes: np.ndarray, hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, whether the same words also start earlier."""
    run, place, at = runs.windows(window)
    by = np.lexsort((runs.text, runs.doc))
    new = (np.diff(runs.doc[by], prepend=0) != 0) | (np.diff(runs.text[by], prepend=0) != 0)
    rank = np.empty(len(by), np.int64)
    rank[by] = np.cumsum(new)
    when = ((rank << 32) + runs.start)[run]
    when += place
    del run, place
    h = _hashed(codes, hashes, window)[at]
    out = np.zeros(len(at), bool)
    while True:
        order = _met_again(h)
        order = order[np.lexsort((when[order], h[order]))]
        head = np.diff(h[order], prepend=~h[order[:1]]) != 0
        first = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
        differ = np.zeros(len(order), bool)
        for k in range(window):
            differ |= codes[at[order] + k] != codes[at[first] + k]
        out[order] = ~differ & (when[order] > when[first])
        if not differ.any():
            return out
        h[order[differ]] = mixed(h[order[differ]] + np.uint64(1))  # equal hash, other words


def _stretches(flag: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each stretch of set flags under one key."""
    before = np.concatenate([[False], flag[:-1] & (key[1:] == key[:-1])]) if len(flag) else flag
    after = np.concatenate([before[1:] & flag[1:], [False]]) if len(flag) else flag
    first = np.flatnonzero(flag & ~before)
    return first, np.flatnonzero(flag & ~after) - first + 1


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _squeeze(data: bytes) -> bytes:
    out = pa.BufferOutputStream()
    with pa.CompressedOutputStream(out, "zstd") as packer:
        packer.write(data)
    return out.getvalue().to_pybytes()


def _expand(data: pa.Scalar) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data.as_buffer()), "zstd").read()


_PACKED = "bucket int, words binary, codes binary, runs binary"


def _packed(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    def row(bucket: int, words: bytes | None, codes: bytes | None, runs: Runs) -> dict:
        return {"bucket": bucket, "words": words, "codes": codes, "runs": _squeeze(np.stack(runs).astype("<i8").tobytes())}

    schema = pa.schema([("bucket", pa.int32()), ("words", pa.binary()), ("codes", pa.binary()), ("runs", pa.binary())])
    gram = min(GRAM, window)
    for docs in text_chunks(batches, STRETCH_BYTES):
        vocabulary, parts, about = Vocabulary(), [], []
        for doc, key, text in docs:
            found = text.split()
            if len(found) >= window:
                parts.append(vocabulary.encode(found))
                about.append((doc, key, 0, len(found) - window + 1))
        if not about:
            continue
        runs = Runs(*np.array(about, np.int64).T)
        by = np.argsort(vocabulary.words())  # sorted words compress better
        hashes, words, number = vocabulary.hashes()[by], vocabulary.words()[by], np.empty(len(by), np.uint32)
        number[by] = np.arange(len(by))
        codes = number[np.concatenate(parts)]
        del parts, docs
        repeated = _repeated(runs, codes, hashes, window)
        run, place, at = runs.windows(window)
        minimiser = _sliding_min(_hashed(codes, hashes, gram, np.uint32), window - gram + 1)[at]
        bucket = (minimiser % np.uint32(buckets)).astype(np.int32)
        del minimiser
        first, n = _stretches(repeated, run)
        rows = [row(int(bucket[0]), None, None, runs.pick(run[first], place[first], n))] if len(first) else []
        first, n = _stretches(~repeated, run.astype(np.int64) * buckets + bucket)
        by = np.argsort(bucket[first], kind="stable")
        first, n = first[by], n[by]
        edges = np.flatnonzero(np.diff(bucket[first], prepend=-1, append=-1))
        for lo, hi in zip(edges, edges[1:]):
            f, k = first[lo:hi], n[lo:hi]
            size = k + window - 1
            own = codes[np.arange(size.sum()) + np.repeat(at[f] - np.cumsum(size) + size, size)]
            used = np.zeros(len(words), bool)
            used[own] = True
            own = (np.cumsum(used) - 1)[own].astype("<u4")
            planes = np.ascontiguousarray(own.view(np.uint8).reshape(-1, 4).T).tobytes()  # like bytes together compress better
            rows.append(row(int(bucket[f[0]]), _squeeze(b" ".join(words[used])), _squeeze(planes), runs.pick(run[f], place[f], k)))
        yield pa.RecordBatch.from_pylist(rows, schema)


def _counted(table: pa.Table, window: int) -> pa.Table:
    """Repeated windows of one bucket, as runs."""
    vocabulary, codes, open_runs, known = Vocabulary(), [], [], []
    for words, own, runs in zip(*(table[c] for c in ("words", "codes", "runs"))):
        runs = np.frombuffer(_expand(runs), "<i8").reshape(4, -1)
        if not words.is_valid:
            known.append(runs)
            continue
        own = np.ascontiguousarray(np.frombuffer(_expand(own), np.uint8).reshape(4, -1).T).view("<u4").ravel()
        codes.append(vocabulary.encode(_expand(words).split(b" "))[own])
        open_runs.append(runs)
    if open_runs:
        runs = Runs(*np.concatenate(open_runs, axis=1))
        repeated = _repeated(runs, np.concatenate(codes), vocabulary.hashes(), window)
        run, place, _ = runs.windows(window)
        first, n = _stretches(repeated, run)
        known.append(np.stack(runs.pick(run[first], place[first], n)))
    return pa.table(dict(zip(("doc", "text_hash", "start", "n"), np.concatenate(known, axis=1))))


@F.pandas_udf(StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
def _cut(pieces: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, covers in pieces:
        rows = []
        for text, cover in zip(texts, covers):
            words = (text or "").encode().split()
            kept, done = [], 0
            for c in sorted(cover if cover is not None else (), key=lambda c: c["start"]):
                kept += words[done:c["start"]]
                done = max(done, c["end"])
            kept += words[done:]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Runs of windows (doc, text_hash, start, n) whose words also start earlier in the corpus."""
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)

    def counted(table: pa.Table) -> pa.Table:
        return _counted(table, window)

    keyed = docs.select(order_key(docs[doc_id]), F.xxhash64(docs[text]), docs[text].cast("binary"))
    return (keyed.mapInArrow(partial(_packed, window=window, buckets=buckets), _PACKED)
            .groupBy("bucket").applyInArrow(counted, "doc long, text_hash long, start long, n long"))


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20,
                          into: str = "kept") -> DataFrame:
    """Add a struct of the kept ``text``, ``n_words`` and ``n_removed`` to each row.

    A word goes if a window covering it also starts earlier: in a row with a
    smaller id, or further up in the same text.  Windows are judged on the texts
    as given.  Kept words are joined by one space.  NULL, blank and short texts
    lose nothing; a NULL id counts as the smallest.  Repeated rows (same id and
    text) are one document and lose the same words; rows that share only the id
    are ordered by a hash of their texts.  Other columns pass through.
    """
    covers = (repeated_runs(docs, doc_id, text, window).groupBy("doc", "text_hash")
              .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("n") + window - 1).alias("end"))).alias("cover")))
    wide = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    joined = wide.join(covers, (order_key(F.col("row")[doc_id]) == covers.doc) & (F.xxhash64(F.col("row")[text]) == covers.text_hash), "left")
    kept = joined.select("row", _cut(F.col("row")[text], "cover").alias("kept"))
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != into), F.col("kept").alias(into))
