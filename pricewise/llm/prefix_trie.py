"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.textops import stored

# Conversations and turns that a task's trie holds before it is written out and a new one begun.
TRIE_SIZE = 500_000
# Ids that are joined to text at once.
RUN = 8192
NEVER = 1 << 62

NODE_SCHEMA = ("hash binary, parent binary, depth long, conv_id long, inner boolean, n_convs long, n_leaves long, "
               "saved_bytes long, ends array<long>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and, in order, the digest and byte length of each turn's text.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other
    columns are ignored, and so are rows without an id. Turns are ordered by
    number, NULL first, and equal ones by role and digest. A NULL role or text is
    empty. ``conversations`` may name further ids, which have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    step = F.struct("turn", role.alias("role"), digest.alias("code"), F.octet_length(text).cast("long").alias("bytes"))
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.coalesce("steps.code", F.array().cast("array<binary>")).alias("codes"),
        F.coalesce("steps.bytes", F.array().cast("array<long>")).alias("sizes"))


class Path:
    """A conversation, with a hash of its first d turns for every d.

    From depth ``own`` on, no conversation with a smaller id shares its turns.
    ``leaf`` says that no other goes on after its last turn and that it has the smallest id there.
    """

    __slots__ = ("conv", "hashes", "sizes", "own", "leaf")

    def __init__(self, conv: int, codes: list[bytes], sizes: list[int], own: int, leaf: bool):
        self.conv, self.own, self.leaf, self.sizes = conv, own, leaf, [0, *sizes]
        self.hashes = [b""]
        for code in codes:
            self.hashes.append(hashlib.blake2b(self.hashes[-1] + code, digest_size=16).digest())


class Node:
    """A stretch of ``path`` without a branch or an end: its turns after depth ``low``, up to ``high``."""

    __slots__ = ("path", "low", "high", "up", "below", "ends", "first", "members", "leaves", "saved")

    def __init__(self, path: Path, low: int, high: int, up: Node | None):
        self.path, self.low, self.high, self.up = path, low, high, up
        self.below: dict[bytes, Node] = {}
        self.ends: list[int] = []
        self.first = None
        self.members = self.leaves = self.saved = 0


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie whose nodes are known by the hash of their path at its two-fattest depth.

    A conversation's way through it is found by binary search over depths, with
    about log2(turns) look-ups and however long the conversation is.
    """

    def __init__(self):
        self.root = Node(Path(0, [], [], NEVER, False), -1, 0, None)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.size = 0

    def exit_node(self, path: Path) -> tuple[Node, int]:
        """The node where the path leaves the trie, and the depth up to which both agree."""
        node, low, end = self.root, 0, len(path.hashes) - 1
        high = end
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path.hashes[depth])
            if found is None:
                high = depth - 1
            elif found.high <= end and found.path.hashes[found.high] == path.hashes[found.high]:
                node, low = found, found.high
            else:
                node = found
                break
        else:
            # The path may still enter a stretch whose handle lies deeper than the search went.
            node = node.below.get(path.hashes[low + 1], node) if low < end else node
        if node.high == low:
            return node, low
        shared = range(node.low + 1, min(node.high, end) + 1)
        return node, node.low + bisect_left(shared, True, key=lambda d: node.path.hashes[d] != path.hashes[d])

    def _attach(self, node: Node) -> None:
        """Enter a node, new or shortened, under its parent and its handle."""
        node.up.below[node.path.hashes[node.low + 1]] = node
        self.handles[node.path.hashes[fattest(node.low, node.high)]] = node

    def insert(self, path: Path) -> None:
        node, depth = self.exit_node(path)
        if depth < node.high:
            upper = Node(node.path, node.low, depth, node.up)
            node.low, node.up = depth, upper
            self.nodes.append(upper)
            self._attach(upper)
            self._attach(node)
            node = upper
        if depth < len(path.hashes) - 1:
            node = Node(path, depth, len(path.hashes) - 1, node)
            self.nodes.append(node)
            self._attach(node)
            self.size += len(path.hashes)
        node.ends.append(path.conv)
        node.members += 1
        node.leaves += path.leaf
        if not node.first or path.conv < node.first.conv:
            node.first = path
        self.size += 1

    def expand(self) -> Iterator[tuple]:
        """One row per turn of every stretch, from the leaves up, with sums over all conversations below."""
        for node in sorted(self.nodes, key=lambda n: n.high, reverse=True):
            if not node.members:
                continue
            hashes = node.path.hashes
            for depth in range(node.high, node.low, -1):
                node.saved += node.path.sizes[depth] * (node.members - (node.first.own <= depth))
                yield (hashes[depth], hashes[depth - 1] if depth else None, depth, node.first.conv,
                       depth < node.high or bool(node.below), node.members, node.leaves, node.saved,
                       node.ends if depth == node.high else [])
            if up := node.up:
                up.members += node.members
                up.leaves += node.leaves
                up.saved += node.saved
                if not up.first or node.first.conv < up.first.conv:
                    up.first = node.first


def _partial_nodes(paths: DataFrame) -> DataFrame:
    """Nodes of the tries that the tasks build of their own conversations, batch after batch."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("hash", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                            ("inner", pa.bool_()), ("n_convs", pa.int64()), ("n_leaves", pa.int64()),
                            ("saved_bytes", pa.int64()), ("ends", pa.list_(pa.int64()))])

        def written(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
            rows = []
            for row in trie.expand():
                rows.append(row)
                if len(rows) == 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        trie = ZFastTrie()
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "codes", "sizes", "own", "leaf"))):
                trie.insert(Path(*row))
            if trie.size > TRIE_SIZE:
                yield from written(trie)
                trie = ZFastTrie()
        yield from written(trie)

    return paths.select("conv_id", "codes", "sizes", "own", "leaf").mapInArrow(build, NODE_SCHEMA)


def _id_digests(partial: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in runs of 8192 numbers, so a node where very many
    conversations end is dealt over many tasks; the digest itself reads only those runs.
    """
    runs = (partial.select("hash", F.explode("ends").alias("id")).groupBy("hash", F.floor(F.col("id") / RUN).alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("hash").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["hash", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["hash", "ends_sha256"])

    return (runs.repartition("hash").sortWithinPartitions("hash", "run").select("hash", "ids")
            .mapInArrow(digest, "hash binary, ends_sha256 string"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie of all conversations: one row per distinct opening of d turns, d = 0 being the root.

    ``paths`` come from :func:`conversation_paths`. Each task builds a Z-fast trie
    of its conversations; equal openings of different tasks then meet by their hash,
    so an opening that most conversations share is one row per task. A first pass
    finds the smallest id at each node. With it, a second one can count every text
    and every leaf of the whole table once while it sums them up.

    Returns ``conv_id`` (the smallest id with this opening), ``depth`` (turn
    ``depth`` of that conversation is the node's text), ``parent_conv_id`` (NULL
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below, or this
    one, that have no children), ``saved_bytes`` (text bytes that need not be stored
    or computed again, here and below) and ``ends_sha256`` (digest of the ids that
    end here). An empty table gives an empty trie.
    """
    paths = stored(paths, "conversation-paths")
    seen = (_partial_nodes(paths.withColumns({"own": F.lit(NEVER), "leaf": F.lit(False)})).groupBy("hash")
            .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.bool_or("inner").alias("inner")))
    owners = seen.groupBy("conv_id").agg(F.min("depth").alias("own"), F.bool_or(~F.col("inner")).alias("leaf"))
    owned = paths.join(owners, "conv_id", "left").select(
        "conv_id", "codes", "sizes", F.coalesce("own", F.lit(NEVER)).alias("own"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    partial = stored(_partial_nodes(owned), "partial-tries")
    nodes = stored(partial.groupBy("hash").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(n).alias(n) for n in ("n_convs", "n_leaves", "saved_bytes"))), "trie-nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("hash")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("hash").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, "hash", "left").join(_id_digests(partial), "hash", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
