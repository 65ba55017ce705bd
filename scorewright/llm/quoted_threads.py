"""Conversations rebuilt from the quotations in messages, in DataFrame operations only.

Replies quote what they answer behind ``>`` marks, nested for older messages.
Quoted passages are normalised and hashed by level and joined to the messages
that first wrote them; links then lead from every message to the first one of
its conversation, and quotations are cut from the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from scorewright.llm.texts import cut_lineage

_MARKS = r"^(?:\s?>)+"


def _level(line: Column) -> Column:
    return F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _normal(text: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(text, r"\s+", " ")))


def _hashes(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]


def link_quotations(
    messages: DataFrame, id_col: str = "message_id", text_col: str = "text", min_chars: int = 20
) -> DataFrame:
    """``messages`` without quotations in the text, plus ``reply_to``, ``conversation_id`` and ``depth``.

    Ids are in the order of writing. A message answers the first earlier message
    whose text equals its quotation at the lowest level that has one, together
    with all that is quoted below it: so equal short texts ("ok") of several
    conversations are told apart. Where that finds nothing, the passage of one
    level alone decides; if no message wrote that either, the earlier message that first wrote most of its quoted lines (of
    at least ``min_chars`` characters). ``conversation_id`` is the first message
    reached that way, ``depth`` the number of replies from there: sorted by
    conversation, depth and id, messages read in reply order.

    White space and case don't matter for a match. A null or empty text quotes
    nothing and comes back empty. A message without an id starts no
    conversation (null) at depth 0; rows that repeat an id share its links, found
    over the texts of all of them. Columns named like new ones are replaced.

    A passage is joined to one message only, so texts that thousands of messages
    quote cost one row each; chains are followed in steps that double.
    """
    new = ("reply_to", "conversation_id", "depth")
    names = [c for c in messages.columns if c.lower() not in new]
    lines = F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "\n", -1)
    ident = F.col(f"`{id_col}`").alias("id")
    tagged = messages.where(ident.isNotNull()).select(
        ident, F.transform(lines, lambda x: F.struct(_level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("line"))).alias("lines")
    )
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["level"])))
    own_lines = lambda level: F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: _normal(x["line"]))
    stacks = cut_lineage(tagged.select("id", F.transform(levels, lambda n: F.struct(n.alias("level"), own_lines(n).alias("lines"))).alias("stack")))
    passages = stacks.select("id", F.inline("stack"))

    passage = lambda x: F.regexp_replace(F.btrim(F.array_join(x["lines"], " ")), " +", " ")
    texts = F.filter(F.transform("stack", lambda x: F.struct(x["level"], passage(x).alias("text"))), lambda x: x["text"] != "")
    hashed = stacks.select("id", F.transform(texts, lambda x: F.struct(x["level"], *_hashes(x["text"]))).alias("stack"))
    hashed = hashed.select("id", F.transform("stack", lambda x: x["level"]).alias("levels"), F.transform("stack", lambda x: F.struct(x["h1"], x["h2"])).alias("stack"))
    size = F.size("stack")
    part = lambda start, n, ends: F.struct(F.lit(ends).alias("ends"), F.slice("stack", start, n).alias("part"))
    written = hashed.where((size > 0) & (F.get("levels", F.lit(0)) == 0)).select(
        "id", F.explode(F.concat(F.array(part(1, size, True)), F.transform("stack", lambda x, k: part(1, k + 1, False)))).alias("key")
    )

    def quoted_parts(level: Column, k: Column) -> Column:
        """The quotation from place ``k`` on as a whole text, as the upper part of one, and its first passage alone."""
        short = size - k < 2
        parts = [(short, 0, part(k + 1, size - k, True)), (short, 1, part(k + 1, size - k, False)), (F.lit(True), 2, part(k + 1, 1, False))]
        return F.array(*[F.struct(alone.alias("alone"), level.alias("level"), F.lit(n).alias("rank"), key.alias("key")) for alone, n, key in parts])

    quotations = hashed.select("id", "stack", F.inline(F.flatten(F.transform("levels", quoted_parts)))).where("level > 0")
    parents = (
        _first_writers(written.select("id", *_hashes(F.col("key"))), quotations.select("id", "alone", "level", "rank", *_hashes(F.col("key"))))
        .groupBy("id")
        .agg(F.min(F.struct("alone", "level", "rank", "writer")).alias("best"))
        .select("id", F.col("best.writer").alias("parent"))
    )
    single = passages.select("id", "level", F.explode(F.array_distinct("lines")).alias("line")).where(F.char_length("line") >= min_chars)
    single = single.select("id", "level", *_hashes(F.col("line")))
    quoted = single.where("level > 0").join(parents.hint("rebalance"), "id", "left_anti")
    by_line = (
        _first_writers(single.where("level = 0"), quoted)
        .groupBy("id", "writer")
        .agg(F.count(F.lit(1)).alias("n"), F.min("level").alias("level"))
        .groupBy("id")
        .agg(F.min(F.struct("level", -F.col("n"), "writer")).alias("best"))
        .select("id", F.col("best.writer").alias("parent"))
    )
    links = cut_lineage(parents.union(by_line))

    ids = messages.where(ident.isNotNull()).select(ident).distinct()
    path = cut_lineage(
        ids.join(links, "id", "left").select("id", F.coalesce("parent", "id").alias("up"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"))
    )
    walked = None
    while (total := path.agg(F.sum("depth")).first()[0]) != walked:
        walked = total
        above = path.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more")).hint("rebalance")
        path = cut_lineage(path.join(above, "up").select("id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth")))

    threads = path.join(links, "id", "left").select(F.col("id").alias("thread_of"), "up", "depth", "parent").hint("rebalance")
    row = messages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    own = F.filter(F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n", -1), lambda x: _level(x) == 0)
    own = F.btrim(F.array_join(own, "\n"), F.lit(" \n\r\t"))
    return row.join(threads, F.col("row")[id_col] == F.col("thread_of"), "left").select(
        *[own.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
        F.col("parent").alias("reply_to"),
        F.col("up").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def _first_writers(written: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with ``writer``, the first earlier message among ``written`` with the same hashes."""
    writers = written.groupBy("h1", "h2").agg(F.min("id").alias("writer")).hint("rebalance")
    return quoted.join(writers, ["h1", "h2"]).where("writer < id")
