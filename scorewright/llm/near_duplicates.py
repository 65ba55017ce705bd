"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles, hashed once. Its sketch is the k
smallest hashes. Inverted lists of retained values, two at a time, bring documents with
overlapping sketches together, the smallest k values of two sketches' union
estimate their Jaccard similarity, and what passes is verified on full sets.

Equal sets are folded into one node first. Within a list, all nodes are paired
with its most connected one, so a family of thousands of copies costs a few pairs
per member. Only nodes that this leaves in different components are compared with
each other; no list is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.column import Column

from scorewright.llm.texts import cut_lineage, mix, window_hashes, with_text_columns, word_hashes

SKETCH = 64
#: Two sketches must share this part of their union's smallest values. A pair at similarity 0.8 misses it about once in a million.
LEAST_OVERLAP = 36 / 64
#: Part of its pairs of neighbouring values that a sketch shares with one at similarity 0.8: 0.7 on average, less than this about once in 100,000 links.
LEAST_PAIRS = 0.3
#: Part of a sketch by which the inverted lists go beyond what one shared value needs, so that links share that many.
SPARE = 0.15
#: Retained values are counted in this many slots, to tell rare from frequent ones.
SLOTS = 1 << 20
#: Up to so many ids are sent to all tasks to pick texts; beyond, texts are shuffled to the ids.
MOST_BROADCAST = 1_000_000


def shingles(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``words`` words (all words if there are fewer)."""
    return np.unique(window_hashes(word_hashes(text), words).view(np.int64))


def _sketches(docs: DataFrame, words: int, text_col: str) -> DataFrame:
    def describe(text: str) -> tuple:
        full = shingles(text, words)
        place = np.arange(1, len(full) + 1, dtype=np.uint64)
        digests = [int(np.bitwise_xor.reduce(mix(full.view(np.uint64) * place + np.uint64(s))).view(np.int64)) if len(full) else 0 for s in (1, 2)]
        return (len(full), *digests, full[:SKETCH].tolist())

    long = T.LongType()
    fields = [T.StructField(n, long) for n in ("n_shingles", "d1", "d2")]
    return with_text_columns(docs, [*fields, T.StructField("sketch", T.ArrayType(long))], describe, text_col)


def _slot(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)


def _pairs(sketch: pa.ListScalar) -> np.ndarray:
    """A hash of each two neighbouring values of a sketch."""
    values = sketch.values.to_numpy().view(np.uint64)
    return mix(values[:-1] * np.uint64(3) + values[1:]).view(np.int64)


def _postings(nodes: DataFrame) -> DataFrame:
    """Inverted lists ``(value, node, n, weight)`` over the rarest pairs of neighbouring retained values of each node.

    Single shingles are met in more and more unrelated texts as a corpus grows; two that are
    also neighbours in the order of hashes hardly are. Sets with one shingle have no pair
    and no links but to equal sets.

    Sketches that share s of k pairs share m of their k - s + m first pairs in any
    common order; rare ones first keep the lists short. ``weight`` grows with
    the frequency of a node's values, so it is largest in the middle of a family.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            total += np.bincount(_slot(np.concatenate([_pairs(s) for s in batch.column(0)])), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = nodes.select("sketch").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = nodes.sparkSession.sparkContext.broadcast(counts)  # of fixed size

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            values, of, weights = [], [], []
            for row, sketch in enumerate(batch.column(2)):
                found = _pairs(sketch)
                if not len(found):
                    continue
                times = counts[_slot(found)]
                first = np.lexsort((found, times))[: len(found) - math.ceil(LEAST_PAIRS * len(found)) + max(1, int(SPARE * len(sketch)))]
                values.append(found[first])
                of.append(np.full(len(first), row))
                weights.append(np.full(len(first), np.log(times).mean()))
            if values:
                rows = pa.array(np.concatenate(of))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate(weights))],
                    ["value", "node", "n", "weight"],
                )

    kind = nodes.schema["node"].dataType.simpleString()
    return nodes.select("node", "n", "sketch").mapInArrow(spread, f"value long, node {kind}, n long, weight double")


def _full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``(id, full)``: all shingles of the documents in ``ids``, made anew from their texts."""
    if ids.count() <= MOST_BROADCAST:
        ids = F.broadcast(ids)
    field = T.StructField("full", T.ArrayType(T.LongType()))
    return with_text_columns(docs.join(ids, "id", "left_semi"), [field], lambda text: (shingles(text, words),))


def _likely(a: str, b: str) -> Column:
    """Whether two sketches hold enough of the smallest values of their union in common."""
    both = F.array_intersect(a, b)
    enough = lambda found, union_size: F.size(found) >= LEAST_OVERLAP * F.least(F.lit(SKETCH), union_size)
    possible = enough(both, F.greatest(F.size(a), F.size(b)))  # one set operation settles most pairs that fail
    union = F.array_union(a, b)
    return possible & enough(F.array_intersect(F.slice(F.array_sort(union), 1, SKETCH), both), F.size(union))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    sketches = nodes.select("node", "sketch")
    sketched = pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sa")), "a").join(
        sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sb")), "b"
    )
    likely = cut_lineage(sketched.where(_likely("sa", "sb")).select("a", "b"))

    full = _full_sets(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, words)
    checked = likely.join(full.select(F.col("id").alias("a"), F.col("full").alias("fa")), "a").join(
        full.select(F.col("id").alias("b"), F.col("full").alias("fb")), "b"
    )
    common = F.size(F.array_intersect("fa", "fb"))
    return checked.where(100 * common >= percent * (F.size("fa") + F.size("fb") - common)).select("a", "b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``: the smallest node that it reaches.

    Large and small stars in turn (Kiveris and others, 2014) halve the way to the
    smallest node each time; the edges shrink to one per node.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).hint("rebalance")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m")).hint("rebalance")
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.where("a <> b").distinct())


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents whose sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` are linked; ``component_id`` is the smallest id reached over
    links, and the document that has it is ``kept``. Below ``percent`` 80 sketches
    could miss links, so less is refused.

    Texts with fewer words are one shingle; null, empty or blank texts have none,
    are linked with nothing and kept. A row without an id is linked with nothing
    and has no component, but is kept. Rows that repeat an id and a text get equal
    results; those that repeat an id with other texts are judged by their texts.
    """
    if percent < 80:
        raise ValueError("sketches find links of a similarity of 80 percent or more")
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = cut_lineage(_sketches(docs, words, "text"))
    usable = rows.where("id is not null and n_shingles > 0")
    sets = usable.groupBy("n_shingles", "d1", "d2").agg(F.min("id").alias("node"))
    firsts = usable.join(sets.hint("rebalance"), ["n_shingles", "d1", "d2"]).where("id = node")
    nodes = cut_lineage(firsts.select("node", F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["node", "n", "sketch"]))
    postings = _postings(nodes)

    alike = lambda x, y: (100 * F.col(x) >= percent * F.col(y)) & (100 * F.col(y) >= percent * F.col(x))
    lists = postings.groupBy("value").agg(F.max(F.struct("weight", "node", "n")).alias("hub"), F.count(F.lit(1)).alias("size"))
    lists = lists.where("size > 1").select("value", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")).hint("rebalance")
    listed = cut_lineage(postings.join(lists, "value"))  # most values are in one list only and go here
    pair = [F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")]
    stars = listed.where(alike("n", "hub_n")).where("node <> hub").select(*pair).distinct()
    links = cut_lineage(_verified(stars, nodes, docs, words, percent))
    found = cut_lineage(connected(links))

    # What the hubs left: nodes of one list that are in different components. Both nodes of
    # a link share several lists, so a node in too few of these lists has no links left.
    labelled = listed.join(found.hint("rebalance"), "node", "left").select(
        "value", "node", "n", F.coalesce("component", "node").alias("component"), "hub"
    )
    open_lists = labelled.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_nodes = (
        labelled.join(open_lists.select("value").hint("rebalance"), "value")
        .groupBy("node", "n", "component", "hub")
        .agg(F.count(F.lit(1)).alias("lists"))
        .groupBy("node", "n", "component")
        .agg(F.sum("lists").alias("shared"), F.sort_array(F.collect_list(F.struct("lists", "hub"))).alias("hubs"))
        .withColumn("least", F.floor(SPARE * percent / 100 * F.least("n", F.lit(SKETCH))))
        .where(F.col("shared") >= F.col("least"))
    )
    # Hubs of few lists go while they make up less than half of what a link shares: two nodes
    # of a link still have one in common.
    upto = lambda k: F.aggregate(F.slice("hubs", 1, k + 1), F.lit(0).cast("long"), lambda total, x: total + x["lists"])
    kept = F.filter("hubs", lambda x, k: upto(k) > F.floor((F.col("least") - 1) / 2))
    open_nodes = open_nodes.select("node", "n", "component", F.transform(kept, lambda x: x["hub"]).alias("hubs"))
    # Nodes of one list have its hub in common. First, nodes stay whose sketch is near another
    # one's; then full sets are compared inside the join. Both give out no pairs but links: in a
    # family near the limit most pairs are none.
    # Half of each hash will do for the sketches here, and both sides of the join read one shuffle.
    short = nodes.select("node", "n", F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int")).alias("sketch"))
    sketched = open_nodes.join(short, ["node", "n"]).select(F.explode("hubs").alias("hub"), "hubs", "node", "n", "component", "sketch")
    x, y = sketched.alias("x"), sketched.alias("y")
    # Two nodes meet at every hub they share; only the smallest one counts.
    met = lambda hub, hubs, other: F.col(hub) == F.array_min(F.array_intersect(hubs, other))
    differ = (F.col("x.node") != F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & alike("x.n", "y.n")
    near = x.join(y, (F.col("x.hub") == F.col("y.hub")) & differ & met("x.hub", "x.hubs", "y.hubs") & _likely("x.sketch", "y.sketch"), "left_semi")
    near = near.select("hub", "hubs", "node", "n", "component")
    near = cut_lineage(near)
    full = _full_sets(near.select(F.col("node").alias("id")).distinct(), docs, words).withColumnRenamed("id", "node")
    left = near.join(full, "node")
    right = left.select(F.col("hub").alias("other_hub"), *[F.col(c).alias(f"other_{c}") for c in ("hubs", "node", "n", "component", "full")])
    apart = (F.col("component") != F.col("other_component")) & alike("n", "other_n")
    once = met("hub", "hubs", "other_hubs")
    common = F.size(F.array_intersect("full", "other_full"))
    is_link = (F.col("node") < F.col("other_node")) & apart & once & ((100 + percent) * common >= percent * (F.col("n") + F.col("other_n")))
    more = left.join(right, (F.col("hub") == F.col("other_hub")) & is_link).select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    more = cut_lineage(more.distinct())  # the split lists of a family leave thousands of tasks with few links
    if not more.isEmpty():
        found = connected(more.union(found.select("node", "component")))

    labels = sets.join(found, "node", "left").select("n_shingles", "d1", "d2", F.coalesce("component", "node").alias("component_id"))
    judged = rows.join(labels.hint("rebalance"), ["n_shingles", "d1", "d2"], "left")
    component = F.when(F.col("id").isNull(), None).when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return judged.select("id", "n_shingles", component.alias("component_id")).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
