"""Prefix trie of conversations: which openings are shared, by how many, and what computing them once would save.

Conversations are sorted by their turns, so those that share an opening stand together. Neighbours
are joined in falling order of the turns that they have in common, and each join makes the node at
which they part. Sorted rows are taken in blocks of bounded size. A block's own nodes are final; those
on its two outer paths may go on in the next block and are contracted to one row for each block, to be
merged by the code of their opening. Where two blocks meet, their common path was counted twice, which
a seam takes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.llm.grouping import run_starts, whole_groups, written
from transitreach.operators.joins import small_side

#: Conversations in one block, and bytes of their turn codes.
BLOCK, BLOCK_BYTES = 20_000, 16 << 20
#: Bytes of a turn in a sequence: two hashes of role and text, and the text's length.
TURN = 24

_NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
         "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "code": pa.binary(),
         "parent_code": pa.binary(), "ends": pa.binary(), "first_end": pa.int64(), "part": pa.int64(),
         "first_key": pa.binary(), "last_key": pa.binary()}
_SCHEMA = ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in _NODE.items())


def _rows(found: list[dict]) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(found), 10_000):
        yield pa.RecordBatch.from_pylist(found[low: low + 10_000], pa.schema(list(_NODE.items())))


def _common_turns(a: bytes, b: bytes) -> int:
    depth, most = 0, min(len(a), len(b))
    while depth < most and a[depth: depth + TURN] == b[depth: depth + TURN]:
        depth += TURN
    return depth // TURN


def _codes(key: bytes) -> list[bytes]:
    """Code of each opening of a sequence, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    codes = [running.digest()]
    for low in range(0, len(key), TURN):
        running.update(key[low: low + TURN])
        codes.append(running.digest())
    return codes


def _sizes(key: bytes) -> np.ndarray:
    """Bytes of text in the first turns of a sequence, from none to all."""
    return np.append(0, np.cumsum(np.frombuffer(key, ">i8")[2::3]))


def seam(before: bytes, after: bytes) -> list[dict]:
    """What to add to the nodes that two neighbouring blocks have both counted."""
    common, sizes = _common_turns(before, after), _sizes(after)
    leaf = -int(common * TURN == len(before))
    return [{"code": code, "n_convs": 0, "n_children": -int(depth < common), "n_leaves": leaf,
             "saved_tokens": int(sizes[common] - sizes[max(0, depth - 1)])} for depth, code in enumerate(_codes(after)[: common + 1])]


class _Block:
    """Trie of distinct sequences in sorted order, each with the ids of its conversations."""

    def __init__(self, keys: list[bytes], ids: list[list[int]]) -> None:
        self.keys, self.ids = keys, ids
        self.sizes = [_sizes(k) for k in keys]
        self.depth = [len(k) // TURN for k in keys]
        self.first, self.last = list(range(len(keys))), list(range(len(keys)))
        self.count, self.least = [len(i) for i in ids], [i[0] for i in ids]
        self.leaves, self.children, self.below = [0] * len(keys), [0] * len(keys), [0] * len(keys)
        self.above: dict[int, int] = {}

    def _saved(self, node: int, depth: int) -> int:
        """Bytes saved in the subtree of the node at ``depth`` on the way down to ``node``."""
        sizes = self.sizes[self.first[node]]
        return self.below[node] + (self.count[node] - 1) * int(sizes[self.depth[node]] - sizes[max(0, depth - 1)])

    def _node(self, depth: int, first: int) -> int:
        for column, value in ((self.depth, depth), (self.first, first), (self.last, first), (self.count, 0), (self.least, self.least[first]),
                              (self.leaves, 0), (self.children, 0), (self.below, 0)):
            column.append(value)
        return len(self.depth) - 1

    def _hang(self, node: int, under: int) -> None:
        self.above[node] = under
        self.count[under] += self.count[node]
        self.least[under] = min(self.least[under], self.least[node])
        self.last[under] = max(self.last[under], self.last[node])
        self.leaves[under] += self.leaves[node] or 1
        self.children[under] += 1
        self.below[under] += self._saved(node, self.depth[under] + 1)

    def nodes(self) -> list[dict]:
        """Join neighbours, deepest common opening first, and return a row for every opening."""
        rows = len(self.keys)
        common = [_common_turns(a, b) for a, b in zip(self.keys, self.keys[1:])]
        group, top = list(range(rows)), list(range(rows))

        def find(row: int) -> int:
            while group[row] != row:
                group[row] = row = group[group[row]]
            return row

        for edge in sorted(range(rows - 1), key=lambda e: (-common[e], e)):
            a, b = find(edge), find(edge + 1)
            node = top[a]
            if self.depth[node] != common[edge]:
                node = self._node(common[edge], self.first[top[a]])
                self._hang(top[a], node)
            self._hang(top[b], node)
            group[b], top[a] = a, node
        root = top[find(0)]
        if self.depth[root]:
            self._hang(root, self._node(0, 0))
        return self._listed()

    def _listed(self) -> list[dict]:
        outer = {0: _codes(self.keys[0]), len(self.keys) - 1: _codes(self.keys[-1])}

        def codes_of(node: int) -> list[bytes] | None:
            """Codes along an outer path, if the node lies on one."""
            return outer.get(self.first[node], outer[len(self.keys) - 1] if self.last[node] == len(self.keys) - 1 else None)

        found = []
        for node, deepest in enumerate(self.depth):
            above = self.above.get(node)
            codes = codes_of(node)
            top = self.depth[above] + 1 if above is not None else 0
            for depth in range(top, deepest + 1):
                row = {"conv_id": self.least[node], "depth": depth, "n_convs": self.count[node],
                       "n_children": self.children[node] if depth == deepest else 1, "n_leaves": self.leaves[node] or 1,
                       "saved_tokens": self._saved(node, depth)}
                if depth == top and above is not None:
                    if (codes_above := codes_of(above)) is not None:
                        row["parent_code"] = codes_above[depth - 1]
                    else:
                        row["parent_conv_id"] = self.least[above]
                elif depth:
                    row |= {"parent_code": codes[depth - 1]} if codes else {"parent_conv_id": self.least[node]}
                ids = self.ids[node] if node < len(self.keys) and depth == deepest else []
                ends = ",".join(map(str, ids)).encode()
                if codes:
                    row |= {"code": codes[depth]} | ({"ends": ends, "first_end": ids[0]} if ids else {})
                else:
                    row["ends_sha256"] = hashlib.sha256(ends).hexdigest()
                found.append(row)
        return found


def _sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: its turns' codes end to end."""
    for table in whole_groups(batches, ["conv"]):
        turns = np.stack([table.column(c).to_numpy() for c in ("one", "two", "size")], 1).astype(">i8")
        real = table.column("size").to_numpy() >= 0
        starts = run_starts(table, ["conv"])
        ends = np.cumsum(np.add.reduceat(real.astype(np.int64), starts)) * TURN
        data = turns[real].tobytes()
        yield pa.RecordBatch.from_arrays([table.column("conv").combine_chunks().take(pa.array(starts)), pa.array(
            [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())], pa.binary())], ["conv", "key"])


def _tries(block: int):
    """Nodes of each block of a sorted partition, the seams between its blocks, and its first and last sequence."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        ids: list[list[int]] = []
        first = last = None
        rows = size = 0
        for batch in batches:
            for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv").to_pylist()):
                if rows >= block or size >= BLOCK_BYTES:
                    yield from _rows(_Block(keys, ids).nodes())
                    last, keys, ids, rows, size = keys[-1], [], [], 0, 0
                if not keys or keys[-1] != key:
                    if first is None:
                        first = key
                    elif not keys:
                        yield from _rows(seam(last, key))
                    keys.append(key)
                    ids.append([])
                    size += len(key)
                ids[-1].append(conv)
                rows += 1
        if keys:
            yield from _rows(_Block(keys, ids).nodes())
            yield from _rows([{"part": TaskContext.get().partitionId(), "first_key": first, "last_key": keys[-1]}])
    return run


def _seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, after in zip(batch.column("before").to_pylist(), batch.column("first_key").to_pylist()):
            yield from _rows(seam(before, after))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each opening, fed in as they come."""
    code, running = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("code").to_pylist(), batch.column("ends").to_pylist()):
            if own != code:
                done += [(code, running.hexdigest())] if running else []
                code, running = own, hashlib.sha256(ends)
            else:
                running.update(b"," + ends)
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         ["code", "digest"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([code], pa.binary()), pa.array([running.hexdigest()])], ["code", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for every different opening of conversations, the empty one (depth 0) included.

    turns: conv_id, turn, role, text. Turns go by ``turn``, null first, then by role and a hash of the
    text; null roles and texts are empty, and repeated rows are turns of their own. conversations lists
    conv_ids that count even without turns. Rows without a conv_id are left out, and without conversations
    there are no rows.

    Returns, for the conversations that start with the opening: conv_id (the smallest), depth (turns),
    parent_conv_id (conv_id of the opening one turn shorter), n_convs, n_children (openings one turn
    longer), n_leaves (childless openings below, or itself), saved_tokens (UTF-8 bytes that needn't be
    computed again if every opening at or below it is computed once), and ends_sha256 (of the ids of
    conversations that are this opening and no more, in rising order with commas between).

    block is the number of conversations whose trie is built at once; it doesn't change the result.
    A conversation's sequence takes 24 bytes a turn and has to fit in memory; nothing else is bounded
    by the size of a group.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), F.xxhash64(role, text).alias("one"),
                        F.xxhash64(text, F.lit(1), role).alias("two"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        none = F.lit(-1).cast("long")
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None), F.lit(""), none, none, none))
    sequences = (rows.filter("conv is not null").repartition("conv")
                 .sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "one").select("conv", "one", "two", "size")
                 .mapInArrow(_sequences, "conv long, key binary"))
    found = written(sequences.repartitionByRange("key", "conv").sortWithinPartitions("key", "conv").mapInArrow(_tries(block), _SCHEMA), "openings")

    ends = found.filter("part is not null").select("first_key", F.lag("last_key").over(Window.orderBy("part")).alias("before"))
    seams = ends.filter("before is not null").mapInArrow(_seams, _SCHEMA)
    digests = (found.filter("first_end is not null").select("code", "first_end", "ends").repartition("code")
               .sortWithinPartitions("code", "first_end").mapInArrow(_digests, "code binary, digest string"))
    measures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    outer = written(found.filter("code is not null").union(seams).groupBy("code")
                    .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_code").alias("parent_code"),
                         *(F.sum(m).alias(m) for m in measures)).join(digests, "code", "left")
                    .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(b""), 256))), "outer-openings")
    columns = ["conv_id", "depth", "parent_conv_id", *measures, "ends_sha256"]
    inner = found.filter("code is null and part is null")
    under = inner.filter("parent_code is not null").drop("parent_conv_id").select("parent_code", "conv_id", "depth", *measures, "ends_sha256") \
        .union(outer.select("parent_code", "conv_id", "depth", *measures, "ends_sha256"))
    parents = outer.select(F.col("code").alias("parent_code"), F.col("conv_id").alias("parent_conv_id"))
    return inner.filter("parent_code is null").select(columns).union(
        under.join(small_side(parents), "parent_code", "left").select(columns))
