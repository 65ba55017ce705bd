"""Benchmark items found in documents, also with some words changed.

Texts are strings over words (letters and digits, case ignored). The CGK
random walk copies a string and, after each symbol, stays or moves on by a
random bit that depends on step and symbol; strings at a small edit distance
fall into step again and agree in most places, so edit distance becomes
Hamming distance. Locality-sensitive hashing samples a few places of short
walks. Each repetition has new bits and starts at another word of the items, as
words left out or put in part longer walks for good. Repetitions are added until
they find the target share of edited trial items, and the edit distance of each
candidate is then computed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.texts import mix, with_block_columns, word_hashes

#: Marks become spaces; letters, digits and all bytes of other scripts stay.
_MARKS_OUT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> np.ndarray:
    return word_hashes(text.encode().translate(_MARKS_OUT))


def edit_distance(item: Sequence[int], window: Sequence[int], anywhere: bool = False) -> tuple[int, int]:
    """Least edit distance of ``item`` to a prefix of ``window``, and the length of the shortest such prefix.

    With ``anywhere``, to any run of words in ``window``, and the end of the first such run.
    Bit-parallel: one column of the distance table is held in two integers.
    """
    m = len(item)
    where: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        where[word] |= 1 << k
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = (m, 0)
    for n, word in enumerate(window, 1):
        same = where.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up = (right_up << 1 | (not anywhere)) & full
        right_down = (right_down << 1) & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        best = min(best, (distance, n))
    return best


class WordSet:
    """A set of word hashes that may also claim a few others (one table look-up per word)."""

    BITS = np.uint64(18)

    def __init__(self, words: np.ndarray):
        self.table = np.zeros(1 << int(self.BITS), dtype=bool)
        self.table[words >> (np.uint64(64) - self.BITS)] = True

    def may_hold(self, words: np.ndarray) -> np.ndarray:
        return self.table[words >> (np.uint64(64) - self.BITS)]


@dataclass
class Walk:
    """One repetition: the item word it starts at, the random bits of each step, the sampled steps, and the items by their hash."""

    offset: int
    multipliers: np.ndarray
    steps: list[int]
    firsts: WordSet | None = None
    keys: np.ndarray | None = None
    items: np.ndarray | None = None


@dataclass
class ItemGroup:
    """Items of similar length."""

    shortest: int
    allowed: int
    vocabulary: WordSet
    walks: list[Walk]


def _next(words: np.ndarray, at: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """One step of the walk: stay or move on by a random bit of the word (its multiply-shift hash)."""
    return np.minimum(at + ((words[at] * multiplier) >> np.uint64(63)).astype(np.int64), len(words) - 1)


def _walk(words: np.ndarray, at: np.ndarray, walk: Walk) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each position ``at``; return the hash of the sampled words and which starts are left.

    Starts whose first sampled word is none of ``walk.firsts`` are dropped there.
    """
    which, key, done = np.arange(len(at)), np.zeros(len(at), dtype=np.uint64), 0
    for step in walk.steps:
        for k in range(done, step):
            at = _next(words, at, walk.multipliers[k])
        found = words[at]
        if step == walk.steps[0] and walk.firsts is not None:
            left = walk.firsts.may_hold(found)
            at, which, key, found = at[left], which[left], key[left], found[left]
        done = step
        key = mix(key * np.uint64(3) + found)
    return key, which


def edited_copies(words: np.ndarray, edits: int, random: np.random.Generator) -> list[np.ndarray]:
    """``words`` with ``edits`` words replaced, left out or put in at random places, and with one run of them left out or put in."""
    new = random.integers(0, 2**63, edits, dtype=np.uint64)
    places = random.choice(len(words), edits, replace=False)
    replaced = words.copy()
    replaced[places] = new
    start = int(random.integers(0, len(words) - edits + 1))
    return [
        replaced,
        np.delete(words, places),
        np.insert(words, random.integers(0, len(words) + 1, edits), new),
        np.delete(words, slice(start, start + edits)),
        np.insert(words, start, new),
    ]


class Trial:
    """Made-up items of given lengths with as many edits as are allowed, to measure what walks find."""

    def __init__(self, lengths: Sequence[int], tolerance: float, random: np.random.Generator, items: int = 400):
        originals = [random.integers(0, 2**63, n, dtype=np.uint64) for n in random.choice(np.unique(lengths), items)]
        copies = [edited_copies(words, int(tolerance * len(words)), random) for words in originals]
        self.kinds = len(copies[0])
        self.items = np.concatenate(originals)
        self.starts = np.cumsum([0, *(len(words) for words in originals[:-1])])
        flat = [copy for of_item in copies for copy in of_item]
        self.words = np.concatenate(flat)
        self.copy = np.repeat(np.arange(len(flat)), [len(copy) for copy in flat])
        self.found = np.zeros(len(flat), dtype=bool)

    def add(self, walk: Walk) -> None:
        """Note the copies that ``walk`` finds."""
        wanted, _ = _walk(self.items, self.starts + walk.offset, walk)
        at = np.flatnonzero(self.words == self.items[self.starts + walk.offset][self.copy // self.kinds])
        keys, _ = _walk(self.words, at, walk)
        self.found[self.copy[at[keys == wanted[self.copy[at] // self.kinds]]]] = True

    def recall(self) -> float:
        """The share found of the kind of edit that is found least."""
        return float(self.found.reshape(-1, self.kinds).mean(axis=0).min())


class ItemIndex:
    """LSH tables over items, for windows within ``tolerance`` edits per item word."""

    def __init__(self, items: Sequence[tuple[object, str]], tolerance: float, recall: float, samples: int = 4, reach: int = 8):
        if not 0 <= tolerance <= 0.35:
            raise ValueError("tolerance must lie from 0 to 0.35: beyond, edits may cover every word that a walk can start at")
        self.ids = [k for k, _ in items]
        self.words = [plain_words(text) for _, text in items]
        self.word_sets = [frozenset(words.tolist()) for words in self.words]
        self.tolerance = tolerance
        by_length = defaultdict(list)
        for k, words in enumerate(self.words):
            if len(words):
                by_length[int(math.log(len(words), 1.4))].append(k)
        self.groups = [self._group(members, samples, reach, recall) for _, members in sorted(by_length.items())]

    def _group(self, members: list[int], samples: int, reach: int, recall: float) -> ItemGroup:
        lengths = [len(self.words[k]) for k in members]
        shortest = min(lengths)
        flat = np.concatenate([self.words[k] for k in members])
        starts = np.cumsum([0, *lengths[:-1]])
        random = np.random.default_rng(shortest)
        # A walk takes at most one word per step, so it stays inside the item.
        reach = min(reach, -(-shortest // 2))
        trial = Trial(lengths, self.tolerance, random)
        walks = []
        # The trial is a sample: half of the misses that the target allows are left for its error.
        while trial.recall() < (1 + recall) / 2:
            steps = [0, *sorted((1 + random.choice(reach - 1, min(samples, reach) - 1, replace=False)).tolist())] if reach > 1 else [0]
            bits = random.integers(0, 2**63, reach, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            walk = Walk(int(random.integers(0, shortest - reach + 1)), bits, steps)
            trial.add(walk)
            at = starts + walk.offset
            keys, _ = _walk(flat, at, walk)
            order = np.argsort(keys, kind="stable")
            walk.firsts, walk.keys, walk.items = WordSet(flat[at]), keys[order], np.array(members)[order]
            walks.append(walk)
        allowed = int(self.tolerance * max(lengths))
        return ItemGroup(shortest, allowed, WordSet(flat), walks)

    def search(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, object, int, int, int]]:
        """Matches ``(text, item, distance, first word, words)`` in texts laid one behind the other, each up to its end in ``ends``."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        begins = np.concatenate([[0], ends[:-1]])
        for group in self.groups:
            if len(words) == 0:
                break
            # A window within the allowed edits holds all but that many of its words from the items' vocabulary.
            known = np.concatenate([[0], np.cumsum(group.vocabulary.may_hold(words))])
            upto = np.minimum(np.arange(len(words)) + group.shortest, len(words))
            likely = np.concatenate([[0], np.cumsum(known[upto] - known[:-1] >= group.shortest - group.allowed)])
            # Edits before a walk's first word move it by as many words at most.
            near = np.arange(-group.allowed, len(words))
            near = near[likely[np.minimum(near + group.allowed + 1, len(words))] > likely[np.maximum(near - group.allowed, 0)]]
            tried: set[tuple[int, int, int]] = set()
            for walk in group.walks:
                starts = near + walk.offset
                starts = starts[(starts >= 0) & (starts < len(words))]
                key, which = _walk(words, starts, walk)
                low, high = np.searchsorted(walk.keys, key), np.searchsorted(walk.keys, key, side="right")
                for hit in np.flatnonzero(high > low):
                    at = int(starts[which[hit]])
                    text = int(np.searchsorted(ends, at, side="right"))
                    tried.update((text, at - walk.offset, int(k)) for k in walk.items[low[hit] : high[hit]])
            compared: set[tuple[int, int]] = set()
            for text, start, k in sorted(tried):
                size = len(self.words[k])
                most = int(self.tolerance * size)
                begin, end = int(begins[text]), int(ends[text])
                first = max(begin, start - most)
                around = words[first : min(end, start + size + 2 * most)].tolist()
                if len(self.word_sets[k].difference(around)) > most:
                    continue  # each word that is missing takes an edit
                item = self.words[k].tolist()
                least, length = edit_distance(item, around, anywhere=True)
                if least > most:
                    continue
                # The run that ends there is as long as the item, up to its edits.
                middle = first + length - size
                for start in range(max(begin, middle - least), min(end, middle + least + 1)):
                    if (start, k) in compared:
                        continue
                    compared.add((start, k))
                    distance, length = edit_distance(item, words[start : min(end, start + size + most)].tolist())
                    if distance <= most and (distance, start) < found.get((text, k), (most + 1, 0, 0))[:2]:
                        found[text, k] = (distance, start, length)
        return [(text, self.ids[k], d, start - int(begins[text]), n) for (text, k), (d, start, n) in sorted(found.items())]


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    text_col: str = "text",
    tolerance: float = 0.2,
    recall: float = 0.99,
    items_per_block: int = 20_000,
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with ``leaks``: the items that each whole text holds, with at most ``tolerance`` edits per item word.

    A leak has the item's id, the edit distance in words, the first word of the
    best window (from 0) and its number of words. Items are the stated query
    set: they are taken in blocks of bounded size, each held by every task.
    Null or empty texts hold nothing, and items without words are found
    nowhere; equal items are all reported. Repeated rows and null ids need no
    care; a column named ``leaks`` is replaced.
    """
    kind = items.schema[item_id].dataType
    leak = T.StructType(
        [T.StructField("item", kind), *[T.StructField(n, T.IntegerType()) for n in ("distance", "first_word", "n_words")]]
    )
    chosen = items.select(F.col(f"`{item_id}`").alias("id"), F.coalesce(F.col(f"`{item_text}`"), F.lit("")).alias("text"))
    blocks = max(1, -(-chosen.count() // items_per_block))
    out, names = docs, []
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([(r["id"], r["text"]) for r in rows], tolerance, recall)

        def describe(texts: list[str], index: ItemIndex = index) -> list[tuple]:
            words = [plain_words(t) for t in texts]
            leaks: list[list[dict]] = [[] for _ in texts]
            ends = np.cumsum([len(w) for w in words])
            for text, item, distance, first, n in index.search(np.concatenate(words), ends):
                leaks[text].append({"item": item, "distance": distance, "first_word": first, "n_words": n})
            return [(found,) for found in leaks]

        names.append(f"leaks_of_block_{block}")
        last = block == blocks - 1
        out = with_block_columns(out, [T.StructField(names[-1], T.ArrayType(leak))], describe, text_col, keep_text or not last)
    others = [F.col(f"`{c}`") for c in out.columns if c not in names and c.lower() != "leaks"]
    return out.select(*others, F.concat(*names).alias("leaks"))
