"""Join documents whose sets of word n-grams are nearly the same, with prefix trees.

Which sets can be linked at all is found without missing any: two sets with a
Jaccard similarity of 85 % differ in few members, so if both are dealt by hash into
one part more than that, some part is equal.  Each part's hash is posted, and sets
that share a posting are candidates of one family.

Within a family the sets are put in one order, most frequent n-grams first, and
stored in a tree in which sets with a common start share its path.  A set walks down
the tree once for all others: what it shares with a path counts for every set below.
It turns back where the members still to come, of its own or below, can't reach the
similarity any more, and where all sets below are in its group already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.families import join_groups, linked_groups
from gaugeworks.llm.graph import components, thinned
from gaugeworks.llm.storage import stored
from gaugeworks.llm.words import Vocabulary, mixed, order_key, text_chunks, window_hashes
from gaugeworks.session import ship_package

NGRAM = 4
LINK_PERCENT = 85
CHUNK_BYTES = 2_000_000
LARGEST_SET = 2**31


def ngram_sets(texts: list[list[bytes]], width: int = NGRAM) -> list[np.ndarray]:
    """The distinct n-grams of each word list, as sorted 64-bit hashes; a shorter text is one n-gram."""
    vocabulary = Vocabulary()
    codes = [vocabulary.encode(t) for t in texts]
    hashes = vocabulary.hashes()
    return [np.unique(mixed(window_hashes(hashes[c], min(width, len(c))) + np.uint64(min(width, len(c)))))
            if len(c) else np.empty(0, np.uint64) for c in codes]


def _size_classes() -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each class, and by how many members a set of the class and a linked larger one differ.

    A set's larger partners are in its own class or the next.
    """
    least = [1]
    while least[-1] < LARGEST_SET:
        least.append(max(least[-1] + 1, (least[-1] - 1) * 100 // LINK_PERCENT + 1))
    most = np.array(least[1:]) - 1
    return np.array(least[:-1]), (100 - LINK_PERCENT) * (most + most * 100 // LINK_PERCENT) // (100 + LINK_PERCENT)


_LEAST, _DIFFER = _size_classes()
_PARTS = _DIFFER + 2 + _DIFFER // 50


def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of which any two linked sets share one, and the set of each.

    Equal parts may all be empty only if both sets have many empty parts.  Such
    sets post their smallest members as well, as many as a linked set can't lack.
    """
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    high, spread = members >> np.uint64(32), mixed(members)
    found, owners = [], []
    own = np.searchsorted(_LEAST, sizes, "right") - 1
    lacking = sizes - -(-LINK_PERCENT * sizes // 100)  # members that a linked set may not have
    for classes in (own, own - 1):  # its own partners, and smaller ones
        takes_part = (sizes > 0) & (classes >= 0) & ((classes == own) | (sizes - lacking < _LEAST[own]))
        kept = np.repeat(takes_part, sizes)
        of = np.repeat(np.arange(len(sets)), sizes)[kept]
        if not len(of):
            continue
        part = (high[kept] * _PARTS[classes].astype(np.uint64)[of]) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (part[1:] != part[:-1])])
        owner = of[starts]
        kind = classes[owner].astype(np.uint64) << np.uint64(32)
        found.append(mixed(np.add.reduceat(spread[kept], starts) + mixed(kind + part[starts] + np.uint64(1))))
        owners.append(owner)
        sparse = takes_part & (np.bincount(owner, minlength=len(sets)) <= _DIFFER[classes])
        for i in np.flatnonzero(sparse):
            found.append(mixed(sets[i][:lacking[i] + 1] * np.uint64(2 * classes[i] + 3)))
            owners.append(np.full(len(found[-1]), i))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


_POSTED = "doc long, row long, node long, n_shingles long, postings array<long>"


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_chunks(batches, CHUNK_BYTES):
        sets = ngram_sets([text.lower().split() for *_, text in docs])  # bytes: only A-Z change
        hashes, owners = _postings(sets)
        order = np.argsort(owners, kind="stable")
        ends = np.concatenate([[0], np.bincount(owners, minlength=len(sets)).cumsum()]).astype(np.int32)
        doc, row = zip(*((d, r) for d, r, _ in docs))
        node = mixed(np.array([s.sum(dtype=np.uint64) for s in sets])).view(np.int64)
        sizes = np.array([len(s) for s in sets])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(row, pa.int64()), pa.array(node, mask=sizes == 0), pa.array(sizes),
             pa.ListArray.from_arrays(ends, hashes[order].view(np.int64))],
            [c.split()[0] for c in _POSTED.split(", ")])


class Node:
    """The sets ``low`` to ``high`` of the order, which agree up to ``end``; the first ``n_ends`` have no more."""

    __slots__ = ("low", "high", "end", "n_ends", "below", "smallest", "longest")

    def __init__(self, low: int, end: int, n_ends: int = 0):
        self.low, self.end, self.n_ends, self.below = low, end, n_ends, []


def prefix_tree(sets: list[np.ndarray], sizes: np.ndarray) -> Node:
    """A tree of sets given in lexicographic order; ``sizes`` also counts members that are not in them."""
    lengths = np.array([len(s) for s in sets])
    root = Node(0, 0)
    path = [root]

    def close(node: Node, high: int) -> None:
        node.high = high
        node.smallest, node.longest = sizes[node.low:high].min(), lengths[node.low:high].max()

    for i, members in enumerate(sets):
        same = 0
        if i:
            n = min(lengths[i - 1], lengths[i])
            differ = sets[i - 1][:n] != members[:n]
            same = int(differ.argmax()) if differ.any() else int(n)
        done = None
        while path[-1].end > same:
            done = path.pop()
            close(done, i)
        if path[-1].end < same:  # the set leaves the last path midway
            fork = Node(done.low, same)
            fork.below.append(done)
            path[-1].below[-1] = fork
            path.append(fork)
        if lengths[i] == path[-1].end:
            path[-1].n_ends += 1
        else:
            leaf = Node(i, int(lengths[i]), 1)
            path[-1].below.append(leaf)
            path.append(leaf)
    for node in path:
        close(node, len(sets))
    return root


def join_by_tree(texts: list[bytes], groups: np.ndarray, asks: np.ndarray) -> None:
    """Join the groups of texts with a link between them; at least one of the two asks."""
    sets = ngram_sets([t.lower().split() for t in texts])
    sizes = np.array([len(s) for s in sets])
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(times), np.uint32)
    place[np.argsort(-times, kind="stable")] = np.arange(len(times), dtype=np.uint32)
    # An n-gram that only one set has counts for its size alone.
    sets = [np.sort(place[w[times[w] > 1]]) for w in np.split(which, sizes.cumsum()[:-1])]
    order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()))
    sets, sizes, asks, ordered = [sets[i] for i in order], sizes[order], asks[order], groups[order]
    root, has = prefix_tree(sets, sizes), np.zeros(len(times), bool)
    linked = lambda shared, i, other: (100 + LINK_PERCENT) * shared >= LINK_PERCENT * (sizes[i] + other)
    for i in np.flatnonzero(asks):
        own = sets[i]
        has[own] = True
        open_ = [(root, 0, 0)]
        while open_:
            node, start, shared = open_.pop()
            if (ordered[node.low:node.high] == ordered[i]).all():
                continue
            path, left = sets[node.low][start:node.end], len(own)
            if len(path):
                shared += np.count_nonzero(has[path])
                left -= np.searchsorted(own, path[-1], "right")
            if not linked(shared + min(left, node.longest - node.end), i, node.smallest):
                continue
            for j in range(node.low, node.low + node.n_ends):
                if linked(shared, i, sizes[j]):
                    join_groups(ordered, np.array([i, j]))
            open_ += [(below, node.end, shared) for below in node.below]
        has[own] = False
    groups[order] = ordered


def _short(node: str) -> Column:
    return F.shiftright(node, 32).cast("int")


def _candidates(posted: DataFrame) -> DataFrame:
    """Edges (a, b) between the short names of nodes that share a posting.

    The entries are by far the largest table here, so each holds its posting and half
    of its node's bits, nothing else.  Nodes of one short name are candidates of each
    other: an edge from the name to itself makes them a family, even without others.
    """
    posted = posted.where("node is not null").select(_short("node").alias("a"), "node", "postings")
    # In this order the short name's padding and the next row's header, all constant, compress as one.
    entries = posted.select(F.explode("postings").alias("posting"), "a")
    # One shuffle of the entries serves both to find the first node and to pair others with it.
    pairs = entries.withColumn("b", F.min("a").over(Window.partitionBy("posting"))).where("a > b").select("a", "b")
    alike = posted.groupBy("a").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return thinned(pairs).union(alike.select("a", "a"))


def joined_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of four-word n-grams overlap by 85 % and more.

    Returns, per row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (the smallest id reachable over links, its own included).
    Letters A-Z compare as lower case.  A text of fewer than four words is one
    n-gram; NULL and blank texts have none and link with nothing.  Rows that repeat an
    id are documents of their own.  A NULL id counts as the smallest.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(order_key(docs[doc_id]).alias("doc"), F.xxhash64(order_key(docs[doc_id]), docs[text].cast("binary")).alias("row"),
                        docs[text].cast("binary").alias("text"))
    posted = stored(texts.mapInArrow(_posted, _POSTED), "set-postings")
    # Equal sets are one node, so copies add nothing from here on.
    families = components(_candidates(posted)).select(F.col("node").alias("short"), F.col("component").alias("family"))
    members = posted.withColumn("short", _short("node")).join(families, "short").groupBy("node", "family").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"))
    groups = linked_groups(members, texts.select("row", "text"), join_by_tree)
    named = posted.select("doc", "n_shingles", "row", "node").join(groups, "node", "left")
    # Documents without words stand alone; a row's own key names them.
    named = named.withColumn("group", F.coalesce("component", "node"))
    heads = named.where("group is not null").groupBy("group").agg(F.min("doc").alias("head"))
    back = lambda c: F.nullif(c, F.lit(-(2**63)))
    return named.join(heads, "group", "left").select(
        back(F.col("doc")).alias("doc_id"), "n_shingles", back(F.coalesce("head", "doc")).alias("component_id"))
