"""Context-tree weighting over bytes: how likely a text is under a corpus.

A byte is eight binary decisions. Each decision is counted in the context of
the last 0, 1, ... D bytes; every context estimates it (Krichevsky-Trofimov),
and the estimates of all depths are mixed with the weights that the training
texts give them, which is what context-tree weighting computes from the leaves
to the root. A unigram model over words is scored beside it.

All counts are kept in Spark tables that grow with the corpus. Documents lie in
blocks; a block asks for the contexts and words that it holds, counts are summed
over blocks, and each block gets back the values that it asked for.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.texts import word_hashes
from scorewright.session import run_dir

DEPTH = 4
_SHARED = 1  # nodes up to this depth are summed over groups of contexts
_END = 0xFF  # never occurs in UTF-8: ends every text and fills the context before it
_END_WORD = np.array([-1], dtype=np.int64)
_CHUNK = 1 << 21


def _word_keys(raw: bytes) -> np.ndarray:
    """Words as negative keys, and the end of the text as one more."""
    return np.concatenate([(word_hashes(raw) | np.uint64(2**63)).view(np.int64), _END_WORD])


def _byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and each end, the context (nearest byte first) and the byte; and where each text begins."""
    gap = bytes([_END]) * DEPTH
    data = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8).astype(np.int64)
    n = len(data) - DEPTH
    keys = data[DEPTH:].copy()
    for d in range(1, DEPTH + 1):
        keys |= data[DEPTH - d : DEPTH - d + n] << (8 * (DEPTH + 1 - d))
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + DEPTH)[:-1]])
    counted = np.ones(n, dtype=bool)
    for d in range(1, DEPTH):  # of the bytes between two texts, only the first is an end
        counted[begins + sizes + d] = False
    return keys[counted], np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])


def _chunks(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    start, texts, size = 0, [], 0
    for row, text in enumerate(table.column("text")):
        texts.append((text.as_py() or "").encode())
        size += len(texts[-1])
        if size >= _CHUNK or row == table.num_rows - 1:
            yield start, texts
            start, texts, size = row + 1, [], 0


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    counts = np.concatenate([n for _, n in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _count_block(table: pa.Table) -> pa.Table:
    """How often the block's training texts hold each key; keys that only others hold count 0."""
    held = table.column("held_out").to_numpy()
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for start, texts in _chunks(table):
        for trains in (True, False):
            chosen = [t for k, t in enumerate(texts) if held[start + k] != trains]
            if chosen:
                keys = np.concatenate([_byte_keys(chosen)[0], *map(_word_keys, chosen)])
                keys, n = np.unique(keys, return_counts=True)
                parts.append((keys, n * trains))
        if len(parts) > 8:
            parts = [_merge(parts)]
    keys, counts = _merge(parts)
    return pa.table({"block": np.full(len(keys), table.column("block")[0].as_py()), "key": keys, "n": counts})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5 (Stirling's series after eight steps up)."""
    up = np.log(np.multiply.reduce([x + k for k in range(8)]))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - up


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def log_weighted(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, below) - np.log(2)


class Tree:
    """The decisions of one bit position, for contexts that are complete from depth 2 on.

    The nodes of depths 0 and 1 draw on contexts of other groups too. A node is numbered by its
    decision (1, then the bits decided so far) and, at depth 1, the last byte.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int):
        symbol, context = keys & 0xFF, keys >> 8
        self.is_one = (symbol >> (7 - bit)) & 1
        place = (((1 << bit) + (symbol >> (8 - bit))) << (8 * DEPTH)) | context
        self.order = np.argsort(place, kind="stable")
        place, ones = place[self.order], self.is_one[self.order] == 1
        counts = counts[self.order].astype(np.float64)
        self.levels, below, starts_below = {}, None, None
        for depth in range(DEPTH, _SHARED, -1):
            level = place >> (8 * (DEPTH - depth))
            new = np.concatenate([[True], level[1:] != level[:-1]])
            starts = np.flatnonzero(new)
            n1 = np.add.reduceat(counts * ones, starts)
            n0 = np.add.reduceat(counts * ~ones, starts)
            own = weighted = log_estimate(n0, n1)
            if below is not None:
                weighted = log_weighted(own, np.add.reduceat(below, np.searchsorted(starts_below, starts)))
            self.levels[depth] = (np.cumsum(new) - 1, n0, n1, np.exp(own - weighted) / (1 if below is None else 2))
            below, starts_below = weighted, starts
        self.nodes = place >> (8 * (DEPTH - _SHARED))
        self.top = (self.nodes[starts], n0, n1, weighted)

    def probability(self, shared: list[np.ndarray]) -> np.ndarray:
        """Of each key's decision. ``shared`` has the zeros, ones and weight of each node of depths 0 and 1. Contexts never seen leave it to shorter ones."""
        mixed, seen = None, None
        ones = self.is_one[self.order] == 1
        for depth in range(DEPTH, -1, -1):
            if depth > _SHARED:
                node, n0, n1, weight = self.levels[depth]
            else:
                node, (n0, n1, weight) = self.nodes >> (8 * (_SHARED - depth)), shared[depth]
            n0, n1, weight = n0[node], n1[node], weight[node]
            own = (np.where(ones, n1, n0) + 0.5) / (n0 + n1 + 1)
            mixed = own if mixed is None else np.where(seen, weight * own + (1 - weight) * mixed, own)
            seen = n0 + n1 > 0
        out = np.empty(len(mixed))
        out[self.order] = mixed
        return out


def _tops(table: pa.Table) -> pa.Table:
    keys, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
    tops = [Tree(keys, counts, bit).top for bit in range(8)]
    node, n0, n1, weighted = (np.concatenate([t[k] for t in tops]) for k in range(4))
    return pa.table({"node": node, "n0": n0, "n1": n1, "weighted": weighted})


def shared_nodes(rows: list[tuple[int, float, float, float]]) -> list[np.ndarray]:
    """Zeros, ones and weight of the nodes of depths 0 and 1, from ``(node, zeros, ones, log weighted below)`` of depth 1."""
    shared = []
    sums = np.zeros((3, 256 << (8 * _SHARED)))
    for node, *values in rows:
        sums[:, node] = values
    for depth in range(_SHARED, -1, -1):
        n0, n1, below = sums
        own = log_estimate(n0, n1)
        weighted = log_weighted(own, below)
        shared.insert(0, np.stack([n0, n1, np.exp(own - weighted) / 2]))
        if depth:
            sums = np.stack([n0, n1, weighted]).reshape(3, -1, 256).sum(axis=2)
    return shared


def _values(grams: DataFrame, groups: int) -> DataFrame:
    """``(key, value)``: log10 of the probability of each byte in its context.

    Contexts that end in the same two bytes share a group. There are at most 2^24 of
    them with their next bytes, so that a group is bounded whatever the corpus holds.
    """
    last_two = F.shiftright("key", 8 * (DEPTH - _SHARED))
    by_context = grams.groupBy(F.pmod(F.xxhash64(last_two), F.lit(groups)).alias("context_group"))
    tops = by_context.applyInArrow(_tops, "node long, n0 double, n1 double, weighted double")
    # 65,280 nodes of depth 1 at most: 255 decisions after each last byte.
    rows = tops.groupBy("node").agg(F.sum("n0"), F.sum("n1"), F.sum("weighted")).collect()
    shared = shared_nodes(rows)

    def score(table: pa.Table) -> pa.Table:
        keys, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
        value = sum(np.log10(Tree(keys, counts, bit).probability(shared)) for bit in range(8))
        return pa.table({"key": keys, "value": value})

    return by_context.applyInArrow(score, "key long, value double")


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 48_000_000,
                group_contexts: int = 500_000) -> DataFrame:
    """Score every text under models learned from the rows where the SQL condition ``held_out`` is not true.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (log10, add-one unigrams over lower-cased words and the end),
    ``score`` (log10 probability of the text's bytes and its end under the context
    tree) and ``bits_per_byte``, its code length.

    A null or empty text is scored as the end alone. Repeated rows count as often
    as they occur; rows without an id are scored and, unless the condition says
    otherwise, learned from. Without training texts all bytes are equally likely.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    held = F.coalesce(F.expr(held_out), F.lit(False))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), held.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.xxhash64("text")), F.lit(size // block_bytes + 1)))

    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language_model", uuid.uuid4().hex)
    rows.groupBy("block").applyInArrow(_count_block, "block long, key long, n long").write.parquet(f"{folder}/asked")
    asked = spark.read.schema("block long, key long, n long").parquet(f"{folder}/asked")
    asked.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("key long, n long").parquet(f"{folder}/counts")
    words = counts.where("key < 0")
    train_tokens, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    grams = counts.where("key >= 0")
    values = _values(grams, max(256, grams.count() // group_contexts)).union(words.select("key", F.col("n").cast("double")))
    answers = asked.select("block", "key").join(values, "key")
    per_token = np.log10(train_tokens + distinct + 1)

    def score(_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, value = answers.column("key").to_numpy(), answers.column("value").to_numpy()
        order = np.argsort(keys)
        keys, value = keys[order], value[order]
        tokens, known, base, scores, size = [], [], [], [], []
        for _, texts in _chunks(table):
            found, begins = _byte_keys(texts)
            scores.append(np.add.reduceat(value[np.searchsorted(keys, found)], begins))
            for raw in texts:
                n = value[np.searchsorted(keys, _word_keys(raw))]
                tokens.append(len(n))
                known.append(int(np.count_nonzero(n)))
                base.append(float(np.log10(n + 1).sum() - len(n) * per_token))
                size.append(len(raw) + 1)
        score = np.concatenate(scores) if scores else np.empty(0)
        return pa.table(
            {
                "id": table.column("id"),
                "held_out": table.column("held_out"),
                "n_tokens": pa.array(tokens, pa.int64()),
                "n_known": pa.array(known, pa.int64()),
                "train_tokens": pa.array([train_tokens] * len(tokens), pa.int64()),
                "base_score": pa.array(base, pa.float64()),
                "score": score,
                "bits_per_byte": -score / np.array(size) * np.log2(10),
            }
        )

    names = ("held_out boolean", "n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double", "bits_per_byte double")
    kind: T.DataType = rows.schema["id"].dataType
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"id {kind.simpleString()}, " + ", ".join(names))
    return scored.withColumnRenamed("id", id_col)
