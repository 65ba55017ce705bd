"""A trie of conversations that begin alike, found with vertical bitmaps.

Consecutive conversations form a shard of bounded size. For each position and
turn, the shard's index holds the set of its conversations with that turn there,
as a bitmap. A walk from the root intersects the bitmap of a node with those of
the next position: that gives its children, their number of conversations and
those that end there. Nodes found in several shards are one node; they meet by a
hash of their turns, with one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.texts import cut_lineage

ROOT = bytes(16)
FOUND = "shard long, place int, depth int, path binary, n_bytes long, members long, first_id long, inner boolean, ends array<long>"
_FOUND_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]


def shard_nodes(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """Rows of ``FOUND`` for conversations with rising ``ids``, parents before their children.

    ``turns`` holds a hash of each turn, ``sizes`` the bytes of its text.
    """
    postings: dict[tuple[int, bytes], int] = {}
    present = [0] * (max(map(len, turns)) + 1)
    for k, own in enumerate(turns):
        bit = 1 << k
        for position, turn in enumerate(own):
            postings[position, turn] = postings.get((position, turn), 0) | bit
            present[position] |= bit
    todo, place = [((1 << len(ids)) - 1, 0, ROOT, 0)], 0
    while todo:
        members, depth, path, n_bytes = todo.pop()
        rest = members & present[depth]
        ended, ends = members ^ rest, []
        while ended:
            k = (ended & -ended).bit_length() - 1
            ends.append(ids[k])
            ended &= ended - 1
        yield ids[0], place, depth, path, n_bytes, members.bit_count(), ids[(members & -members).bit_length() - 1], rest > 0, ends
        place += 1
        while rest:
            k = (rest & -rest).bit_length() - 1
            turn = turns[k][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            todo.append((child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), sizes[k][depth]))


def _batches(rows: Iterable[tuple], schema: str, types: list[pa.DataType], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    names, block = [c.split()[0] for c in schema.split(", ")], []
    make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block, strict=True), types, strict=True)], names)
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield make()
            block = []
    if block:
        yield make()


def _find_nodes(shard_ids: int, shard_turns: int):
    """Nodes of each shard; conversations arrive in the order of their ids and turns."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        ids, turns, sizes, n = [], [], [], 0
        for batch in batches:
            for conversation, turn, size in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if not ids or ids[-1] != conversation:
                    if len(ids) == shard_ids or n >= shard_turns:
                        yield from shard_nodes(ids, turns, sizes)
                        ids, turns, sizes, n = [], [], [], 0
                    ids.append(conversation)
                    turns.append([])
                    sizes.append([])
                if turn is not None:
                    turns[-1].append(turn)
                    sizes[-1].append(size)
                    n += 1
        if ids:
            yield from shard_nodes(ids, turns, sizes)

    return lambda batches: _batches(rows(batches), FOUND, _FOUND_TYPES)


SUMMED = "path binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_SUMMED_TYPES = [pa.binary(), pa.int32(), *[pa.int64()] * 6]


def _sum_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to its nodes. A node and its own figures count in one shard, that of its smallest id."""

    def shard_rows(block: list[tuple]) -> Iterator[tuple]:
        depths = [b[2] for b in block]
        children, leaves, saved = (np.zeros(max(depths) + 2, dtype=object) for _ in range(3))
        above, parents = [None] * (max(depths) + 2), []
        for _, _, depth, _, _, _, conv_id, _, _ in block:
            above[depth + 1] = conv_id
            parents.append(above[depth])
        for parent, (_, _, depth, path, n_bytes, first_id, conv_id, n_convs, inner) in zip(reversed(parents), reversed(block), strict=True):
            own = first_id == conv_id
            n_leaves = leaves[depth + 1] + (own and not inner)
            n_saved = saved[depth + 1] + own * (n_convs - 1) * n_bytes
            yield path, depth, conv_id, parent, n_convs, int(children[depth + 1]), int(n_leaves), int(n_saved)
            children[depth + 1] = leaves[depth + 1] = saved[depth + 1] = 0
            children[depth] += own
            leaves[depth] += n_leaves
            saved[depth] += n_saved

    def rows() -> Iterator[tuple]:
        block: list[tuple] = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if block and block[0][0] != row[0]:
                    yield from shard_rows(block)
                    block = []
                block.append(row)
        if block:
            yield from shard_rows(block)

    return _batches(rows(), SUMMED, _SUMMED_TYPES)


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each path, whose lists arrive in order."""

    def rows() -> Iterator[tuple]:
        path, digest = None, None
        for batch in batches:
            for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = ",".join(map(str, ends)).encode()
                if own == path:
                    digest.update(b"," + text)
                    continue
                if path is not None:
                    yield path, digest.hexdigest()
                path, digest = own, hashlib.sha256(text)
        if path is not None:
            yield path, digest.hexdigest()

    return _batches(rows(), "path binary, ends_sha256 string", [pa.binary(), pa.string()])


def find_prefixes(turns: DataFrame, conversations: DataFrame | None = None, shard_ids: int = 2048, shard_turns: int = 100_000) -> DataFrame:
    """The nodes of every shard (``FOUND``), with the ids of the conversations that end at them (``ends``).

    ``turns`` has the columns conv_id, turn, role and text; ``conversations`` may
    name further conversations, without turns. Turns are ordered by ``turn``, null
    first, equal ones by role and a hash of the turn, so that repeated rows are
    repeated turns. A null role or text is the empty one; rows without a conv_id
    are left out. Memory is bounded by a shard or the longest conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), turn.alias("said"), F.octet_length(text).alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said")
    return cut_lineage(ordered.select("conv_id", "said", "size").mapInArrow(_find_nodes(shard_ids, shard_turns), FOUND))


def prefix_trie(found: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``found`` (see :func:`find_prefixes`).

    ``conv_id`` (the smallest with this beginning), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``, ``n_leaves``
    below or at the node, ``saved_bytes`` that storing each turn of the subtree
    once would save, and ``ends_sha256`` over the ids of those that end here. The
    root has depth 0. No conversations give no rows.
    """
    same = Window.partitionBy("path")
    merged = found.select(
        "shard", "place", "depth", "path", "n_bytes", "first_id",
        F.min("first_id").over(same).alias("conv_id"), F.sum("members").over(same).alias("n_convs"), F.max("inner").over(same).alias("inner"),
    )
    parts = merged.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(_sum_subtrees, SUMMED)
    lists = found.where(F.size("ends") > 0).select("path", "shard", "ends").repartition("path").sortWithinPartitions("path", "shard")
    hashes = lists.select("path", "ends").mapInArrow(_hash_ends, "path binary, ends_sha256 string")
    one = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    added = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]
    ends = F.coalesce(F.max("ends_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    nodes = parts.unionByName(hashes, allowMissingColumns=True).groupBy("path").agg(*one, *added, ends)
    return nodes.drop("path")
