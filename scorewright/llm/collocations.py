"""Phrases whose words keep company more often than chance: collocations.

Words are counted first, and each text is stored as the numbers of its frequent
words. Longer phrases are then counted by dynamic itemset counting. The texts
are dealt into shards that are scanned in a cycle. Pairs of frequent words are
counted from the first scan on; a longer phrase joins in as soon as both of its
subphrases (without the last and without the first word) have reached the
threshold, and leaves after one full cycle, when it has met every shard once. So
several lengths are counted in one scan, and phrases with a rare part are never
counted at all.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.texts import cut_lineage, mix, word_hashes, word_spans
from scorewright.session import run_dir

#: Characters that no phrase spans, and the same as a lookup by byte.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_BLANKED = bytes.maketrans(BREAKS, b" " * len(BREAKS))
WORDS = "lang string, word string, key long, n long"


class WordBlock:
    """The words of many texts, hashed together with the language of their text."""

    def __init__(self, texts: list[str], langs: list[str]):
        parts = [t.encode() for t in texts]
        self.text = b"\n".join(parts).lower()
        flat = self.text.translate(_BLANKED)
        self.starts, self.ends, _ = word_spans(flat)
        codes = {name: k for k, name in enumerate(dict.fromkeys(langs))}
        self.langs = list(codes)
        seeds = [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in codes]
        first_bytes = np.cumsum([0, *[len(p) + 1 for p in parts]])
        self.firsts = np.searchsorted(self.starts, first_bytes)
        self.lang = np.repeat([codes[x] for x in langs], np.diff(self.firsts))
        self.piece = np.cumsum(_IS_BREAK[np.frombuffer(self.text, dtype=np.uint8)], dtype=np.int32)[self.starts]
        self.words = mix(word_hashes(flat, fold_case=False) + np.array(seeds, dtype=np.uint64)[self.lang]).view(np.int64)

    def counts(self) -> tuple:
        """Columns of ``WORDS``; a null word counts all words of its language."""
        keys, first, n = np.unique(self.words, return_index=True, return_counts=True)
        spans = zip(self.starts[first].tolist(), self.ends[first].tolist(), strict=True)
        words = [self.text[start:end].decode() for start, end in spans]
        langs = [self.langs[k] for k in self.lang[first].tolist()]
        totals = np.bincount(self.lang, minlength=len(self.langs))
        nothing = np.zeros(len(totals), dtype=np.int64)
        return langs + self.langs, words + [None] * len(totals), np.append(keys, nothing), np.append(n, totals)

    def numbers(self, known: np.ndarray) -> list[bytes]:
        """Each text as 32-bit numbers: a word's place in the sorted hashes ``known``, from 1.

        0 stands for a word that isn't known, and follows every piece.
        """
        if not len(known) or not len(self.words):
            return [b""] * (len(self.firsts) - 1)
        found = np.minimum(np.searchsorted(known, self.words), len(known) - 1)
        place = np.arange(len(found)) + np.cumsum(np.diff(self.piece, prepend=self.piece[0]) > 0)
        out = np.zeros(place[-1] + 2, dtype=np.int32)
        out[place] = np.where(known[found] == self.words, found + 1, 0)
        bounds = np.append(place, len(out))[self.firsts].tolist()
        return [out[start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:], strict=True)]


def _phrase_keys(columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase, given as columns of two words each."""
    key = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        key = mix(key * np.uint64(3) + column.view(np.uint64))
    return key


def _counts(words: np.ndarray, step: int, shards: int, max_words: int, reached: tuple[np.ndarray, np.ndarray]) -> Iterator[list]:
    """For each size, the phrases that are being counted at ``step``: columns of two words each, first step, count.

    ``reached`` holds sorted hashes of frequent phrases, and the first step at
    which each may be part of a longer one. Phrases that share a hash only make
    more phrases be counted; no count depends on it.
    """
    keys, steps = reached
    at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    begin = np.zeros(len(at), dtype=np.int32)
    for size in range(2, max_words + 1):
        word = lambda k: words[at + k].astype(np.int64) if k < size else np.zeros(len(at), dtype=np.int64)
        columns = [word(k) << 32 | word(k + 1) for k in range(0, max_words, 2)]
        counted = begin + shards > step
        if counted.any():
            rows = [c[counted] for c in (*columns, begin)]
            order = np.lexsort(rows[(size - 1) // 2 :: -1])
            rows = [c[order] for c in rows]
            first = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in rows], axis=0)))
            yield [*[c[first] for c in rows], np.diff(first, append=len(order))]
        if not len(keys) or not len(at) or size == max_words:
            return
        key = _phrase_keys(columns)
        found = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[found] == key
        at, since = at[known], steps[found[known]]
        both = np.flatnonzero(np.diff(at) == 1)
        at, begin = at[both], np.maximum(since[both], since[both + 1])


def _blocks(batches: Iterable[pa.RecordBatch], block_size: int = 2**21) -> Iterator[list[list]]:
    """The columns of many rows; memory is bounded by a block or the longest text."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            rows.append([x.as_py() for x in row])
            size += len(rows[-1][0])
            if size >= block_size:
                yield list(zip(*rows, strict=True))
                rows, size = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, text_col: str = "text", lang_col: str = "lang", shards: int = 3) -> DataFrame:
    """``lang, size, phrase, n`` of every phrase of up to ``max_words`` words found ``min_count`` times in a language.

    Size 0 holds the number of all words of the language. ``docs`` is read twice.
    Tasks are sent 8 bytes for each frequent word, or 12 for each frequent phrase
    that may be part of a longer one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations", uuid.uuid4().hex)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = docs.select(text.alias("text"), F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(WordBlock(texts, langs).counts(), word_types, strict=True)], word_names)

    word_names, word_types = ["lang", "word", "key", "n"], [pa.string(), pa.string(), pa.int64(), pa.int64()]
    words = source.mapInArrow(count_words, WORDS).groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    words.where((F.col("n") >= min_count) | F.col("word").isNull()).write.parquet(f"{folder}/words")
    words = spark.read.schema(WORDS).parquet(f"{folder}/words")
    known = spark.sparkContext.broadcast(np.sort(words.where("word is not null").select("key").toArrow().column(0).to_numpy()))

    def number_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(WordBlock(texts, langs).numbers(known.value), pa.binary())], ["words"])

    numbered = source.mapInArrow(number_words, "words binary").withColumn("shard", F.pmod(F.xxhash64("words"), F.lit(shards)).cast("int"))
    numbered.write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/texts")
    numbered = spark.read.schema("words binary, shard int").parquet(f"{folder}/texts")

    pairs = [f"words_{k}" for k in range(0, max_words, 2)]
    schema = ", ".join([*[f"{c} long" for c in pairs], "begin int", "n long"])

    def scan(step: int, sent) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (texts,) in _blocks(batches, 2**23):
                for columns in _counts(np.frombuffer(b"".join(texts), dtype=np.int32), step, shards, max_words, sent.value):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*pairs, "begin", "n"])

        return numbered.where(F.col("shard") == step % shards).select("words").mapInArrow(run, schema)

    halves = [half for c in pairs for half in (F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(2**32 - 1))]
    numbers = F.filter(F.array(*halves), lambda x: x > 0)
    often, going_on = F.col("n") >= min_count, lambda step: F.col("begin") + shards - 1 > step
    reached = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
    unfinished, finished, step, last = None, [], 0, 0
    while step < last + shards:
        sent = spark.sparkContext.broadcast(reached)
        counts = scan(step, sent)
        if unfinished is not None:
            counts = counts.unionByName(unfinished)
        total = counts.groupBy(*pairs).agg(F.max("begin").alias("begin"), F.sum("n").alias("n"))
        total.where(often | going_on(step)).write.parquet(f"{folder}/counts_{step}")
        sent.destroy()
        total = spark.read.schema(schema).parquet(f"{folder}/counts_{step}")
        parts = total.where(often & (F.size(numbers) < max_words)).select(*pairs).toArrow()
        new = np.setdiff1d(_phrase_keys([c.to_numpy() for c in parts.columns]), reached[0])
        if len(new):
            last = step + 1
            keys, steps = np.append(reached[0], new), np.append(reached[1], np.full(len(new), last, dtype=np.int32))
            order = np.argsort(keys)
            reached = keys[order], steps[order]
        unfinished = total.where(going_on(step))
        finished.append(total.where(often & ~going_on(step)))
        step += 1

    number = F.pandas_udf(lambda key: pd.Series(np.searchsorted(known.value, key) + 1), "long")
    names = words.where("word is not null").select(number("key").alias("number"), "lang", "word")
    frequent = finished[0]
    for more in finished[1:]:
        frequent = frequent.unionByName(more)
    spelt = frequent.select(*pairs, "n", F.posexplode(numbers).alias("place", "number")).join(names, "number").groupBy(*pairs, "n")
    spelt = spelt.agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    phrases = spelt.select("lang", F.size("words").alias("size"), F.array_join("words.word", " ").alias("phrase"), "n")
    single = words.select("lang", F.col("word").isNotNull().cast("int").alias("size"), F.coalesce("word", F.lit("")).alias("phrase"), "n")
    return cut_lineage(phrases.unionByName(single))


def mine_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends; no phrase
    spans a split. A phrase found ``a >= min_count`` times scores
    ``floor(1000 a n / (l r))``, where ``n`` counts all words of the language and
    ``l`` and ``r`` its two parts, at the cut that scores lowest (ties: the
    earliest). A phrase that only occurs within a longer one gives way to it.
    Ranks go by score and ``a``, both falling, then by phrase.

    A null language is ``und``, a null text is empty, repeated rows count again,
    and no phrases give an empty table.
    """
    found = frequent_phrases(docs, min_count, max_words, text_col, lang_col)
    totals = found.where("size = 0").select("lang", F.col("n").alias("all_words"))
    parts = found.where(F.col("size").between(1, max_words - 1)).select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    shorter = F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1)))
    within = phrases.where("size > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    of = lambda side, n: parts.select("lang", F.col("part").alias(side), F.col("part_n").alias(n))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Products of three counts pass 64 bits.
    score = F.expr("(cast(a as decimal(16, 0)) * cast(all_words as decimal(17, 0)) * 1000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = cuts.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
