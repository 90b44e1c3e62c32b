"""Find what conversations share from their start, as a tree of turn prefixes.

Every turn has an id of fixed width: a hash of its role and text, then the size
of the text, big-endian.  A conversation is the ids of its turns in a row.  Spark
sorts these keys into ranges; each task puts its range, run by run, into an
adaptive radix tree and sums up the prefixes it finds there.  The tree branches
at any byte, but only depths at the end of a turn are nodes of the result.

A prefix that two neighbouring runs share is counted in both.  What that counts
twice follows from the last key of one run and the first of the next, so it is
taken off again without looking at the runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored
from gaugeworks.session import ship_package

SIZE_BYTES = 4
WIDTH = 16 + SIZE_BYTES
RUN_BYTES = 4_000_000  # of keys in one tree


class FewChildren:
    """Up to 16 children: their bytes side by side."""

    __slots__ = ("bytes", "nodes")
    room = 16

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Branch | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Branch) -> None:
        at = self.bytes.find(byte)
        if at < 0:
            self.bytes.append(byte)
            self.nodes.append(node)
        else:
            self.nodes[at] = node

    def items(self) -> Iterator[tuple[int, Branch]]:
        return zip(self.bytes, self.nodes)


class SomeChildren:
    """Up to 48 children: a place for each byte that says where its child is."""

    __slots__ = ("at", "nodes")
    room = 48

    def __init__(self):
        self.at, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Branch | None:
        return self.nodes[self.at[byte] - 1] if self.at[byte] else None

    def put(self, byte: int, node: Branch) -> None:
        if self.at[byte]:
            self.nodes[self.at[byte] - 1] = node
        else:
            self.nodes.append(node)
            self.at[byte] = len(self.nodes)

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.at) if at)


class AllChildren:
    """A child's place for each byte."""

    __slots__ = ("nodes",)
    room = 256

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> Branch | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Branch) -> None:
        self.nodes[byte] = node

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


_LARGER = {FewChildren: SomeChildren, SomeChildren: AllChildren}


class Branch:
    """A node of the radix tree: the bytes that lead to it, what ends there and its children."""

    __slots__ = ("path", "end", "children", "count")

    def __init__(self, path: bytes, end: tuple | None = None):
        self.path, self.end, self.children, self.count = path, end, FewChildren(), 0

    def add(self, node: Branch) -> None:
        if self.count == self.children.room:
            larger = _LARGER[type(self.children)]()
            for byte, child in self.children.items():
                larger.put(byte, child)
            self.children = larger
        self.children.put(node.path[0], node)
        self.count += 1


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common from their start."""
    if a == b[:len(a)]:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Branch, key: bytes, end: tuple) -> None:
    """Add a key that the tree doesn't have yet."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.add(Branch(key[at:], end))
            return
        same = _shared(child.path, key[at:at + len(child.path)])
        if same < len(child.path):  # the key leaves this path midway
            upper = Branch(child.path[:same])
            child.path = child.path[same:]
            upper.add(child)
            node.children.put(key[at], upper)
            child = upper
        node, at = child, at + same
    node.end = end


ROOT = bytes(16)


def _next_id(prefix: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(prefix + turn, digest_size=16).digest()


def _ids(key: bytes) -> list[bytes]:
    """Ids of all prefixes of a key, the empty one first."""
    ids = [ROOT]
    for at in range(0, len(key), WIDTH):
        ids.append(_next_id(ids[-1], key[at:at + WIDTH]))
    return ids


def _text_bytes(turn: bytes) -> int:
    return int.from_bytes(turn[-SIZE_BYTES:])


_COUNTS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
_NAMES = [c.split()[0] for c in _COUNTS.split(", ")]


def summed(root: Branch) -> Iterator[tuple]:
    """The counts of every prefix that ends with a turn, children before their parents.

    Paths are walked with a stack, as conversations may be longer than Python's calls are deep.
    """
    ids, turns, key = [], [], bytearray()
    # Of each open branch: where its path starts, the children left, and the sums of those done:
    # members, smallest member, leaves, saved tokens, children at the next turn.
    open_, down = [], root
    while True:
        if down is not None:
            start = len(key)
            key += down.path
            if not ids:
                ids, turns = [ROOT], [0]
            for at in range(start - start % WIDTH, len(key) - WIDTH + 1, WIDTH):
                turn = bytes(key[at:at + WIDTH])
                ids.append(_next_id(ids[-1], turn))
                turns.append(_text_bytes(turn))
            n, first, _ = down.end or (0, None, None)
            open_.append([down, start, down.children.items(), n, first, 0, 0, 0])
        branch, start, left, n, first, leaves, saved, below = open_[-1]
        down = next(left, (None, None))[1]
        if down is not None:
            continue
        open_.pop()
        top = start // WIDTH if open_ else -1
        for depth in range(len(key) // WIDTH, top, -1):
            saved += (n - 1) * turns[depth]
            leaves = leaves or 1
            ends = branch.end[2] if branch.end and depth * WIDTH == len(key) else None
            yield ids[depth], ids[depth - 1] if depth else None, depth, first, n, below, leaves, saved, ends
            below = 1
        if not open_:
            return
        del key[start:], ids[start // WIDTH + 1:], turns[start // WIDTH + 1:]
        upper = open_[-1]
        upper[3] += n
        upper[4] = first if upper[4] is None else min(upper[4], first)
        upper[5] += leaves
        upper[6] += saved
        upper[7] += below


def _counted_twice(last: bytes, first: bytes) -> Iterator[tuple]:
    """What to add to the prefixes that a run ending with ``last`` shares with the next one."""
    depth = _shared(last, first) // WIDTH
    ids, saved = _ids(first[:depth * WIDTH]), 0
    extended = len(last) == depth * WIDTH  # the last key was a leaf of its run
    for d in range(depth, -1, -1):
        saved += _text_bytes(first[(d - 1) * WIDTH:d * WIDTH]) if d else 0
        yield ids[d], ids[d - 1] if d else None, d, None, 0, -int(d < depth), -int(extended), saved, None


def _table(rows: list[tuple], first: bytes | None = None, last: bytes | None = None) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_NAMES)
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
    edge = [first is not None] if first is not None else []
    arrays = [pa.array([*c, *[None] * len(edge)], t) for c, t in zip(columns, types)]
    arrays += [pa.array([None] * len(rows) + [e] * len(edge), pa.binary()) for e in (first, last)]
    return pa.RecordBatch.from_arrays(arrays, [*_NAMES, "first_key", "last_key"])


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple]]:
    """Each key with the number of its conversations, the smallest one and a digest of all."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for key, same in groupby(rows, itemgetter(0)):
        first, n = next(same)[1], 1
        digest = hashlib.sha256(str(first).encode())
        for _, conv_id in same:
            digest.update(f",{conv_id}".encode())
            n += 1
        yield key, (n, first, digest.hexdigest())


def _trees(run_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = root = None
    held = 0
    for key, end in _ended(batches):
        if held >= run_bytes:
            yield from _emitted(summed(root))
            yield _table(list(_counted_twice(last, key)))
            root, held = None, 0
        if root is None:
            root = Branch(b"")
        insert(root, key, end)
        first, last = (key if first is None else first), key
        held += len(key) + 64
    if root is not None:
        yield from _emitted(summed(root))
        yield _table([], first, last)


def _emitted(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == 10_000:
            yield _table(some)
            some = []
    yield _table(some)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(*(c.to_pylist() for c in batch.columns)):
            yield _table(list(_counted_twice(last, first))).select(_NAMES)


def turn_id(role: Column, text: Column) -> Column:
    """The fixed-width id of a turn; a NULL role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    return F.unhex(F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)), size))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text", run_bytes: int = RUN_BYTES) -> DataFrame:
    """One row per distinct start of a conversation, from the empty one on.

    ``conversations`` lists the ids of all conversations where some have no turns.
    Returns ``conv_id`` (the smallest conversation that starts so), ``depth`` in
    turns, ``parent_conv_id`` (that of the start one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (longest starts below it), ``saved_tokens`` (bytes
    of text that needn't be read again if every shared start below is read once) and
    ``ends_sha256`` (of the ids of conversations that end here).

    Turns are in order of ``turn``, NULL first, and those with equal numbers in
    order of their ids; repeated rows are turns of their own.  A NULL role or text is
    empty.  Rows without a conversation id are left out.  A table without
    conversations has no starts.  One conversation's ids travel together, 20 bytes a
    turn; its texts don't.
    """
    ship_package(turns.sparkSession)
    said = turns.where(turns[conv_id].isNotNull()).select(
        turns[conv_id].alias("conv_id"), F.struct(turns[turn].alias("turn"), turn_id(turns[role], turns[text]).alias("id")).alias("said"))
    if conversations is not None:
        silent = conversations.where(conversations[conv_id].isNotNull()).select(conversations[conv_id].alias("conv_id"))
        said = said.unionByName(silent, allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("said")), lambda s: F.hex(s.id))
    keys = said.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))
    found = stored(keys.select("key", "conv_id").repartitionByRange("key").sortWithinPartitions("key", "conv_id")
                   .mapInArrow(partial(_trees, run_bytes), f"{_COUNTS}, first_key binary, last_key binary"), "prefix-counts")
    # One row per range: what a range shares with the one before it.
    before = F.lag("last_key").over(Window.orderBy("first_key"))
    edges = found.where("first_key is not null").select(before.alias("before"), "first_key").where("before is not null")
    counts = found.where("node is not null").select(_NAMES).union(edges.mapInArrow(_seams, _COUNTS))
    total = lambda c: F.sum(c).alias(c)
    nodes = counts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(none)).alias("ends_sha256"))
