"""Shared helpers: per-text columns through Arrow, and word arrays in NumPy.

Words are runs of characters other than the six ASCII white-space characters;
they are found on UTF-8 bytes, where those six never occur inside a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.column import Column
from pyspark.sql.pandas.types import to_arrow_schema

from scorewright.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A fixed random 64-bit value per byte, from which word hashes are summed.
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES[_LOWER_BYTES]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def with_text_columns(
    docs: DataFrame,
    fields: Sequence[T.StructField],
    describe: Callable[[str], tuple],
    text_col: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Append ``fields``, computed by ``describe(text)``, to every row of ``docs``.

    The text itself comes back only with ``keep_text``. A null text is
    described as the empty text. Columns of ``docs`` with the name of a new
    field (in any case) are replaced by it.
    """
    return with_block_columns(docs, fields, lambda texts: [describe(t) for t in texts], text_col, keep_text)


def with_block_columns(
    docs: DataFrame,
    fields: Sequence[T.StructField],
    describe: Callable[[list[str]], list[tuple]],
    text_col: str = "text",
    keep_text: bool = False,
    block_chars: int = 2**21,
) -> DataFrame:
    """Like :func:`with_text_columns`, but ``describe`` takes many texts at once.

    Blocks end after ``block_chars`` characters, so memory is bounded by one
    Arrow batch and one block (or one text, if that is longer).
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new and (keep_text or f.name != text_col)]
    row = F.struct(*[F.col(f"`{f.name}`") for f in kept] or [F.lit(0)])
    source = docs.select(F.col(f"`{text_col}`").alias("text"), row.alias("row"))
    schema = T.StructType([T.StructField("row", source.schema["row"].dataType), *fields])
    arrow = to_arrow_schema(T.StructType(list(fields)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, chars = 0, [], 0
            for end, text in enumerate(batch.column(0), 1):
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars < block_chars and end < batch.num_rows:
                    continue
                columns = zip(*describe(texts), strict=True)
                arrays = [pa.array(values, field.type) for values, field in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(start, end - start), *arrays], ["row", *arrow.names])
                start, texts, chars = end, [], 0

    out = source.mapInArrow(run, schema)
    return out.select(*[F.col("row")[f.name].alias(f.name) for f in kept], *[f.name for f in fields])


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, 2**16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[name] = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | bytes, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order; with ``fold_case`` blind to the case of A-Z."""
    starts, ends, data = word_spans(text)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    np.cumsum(values[data] * _power_table("up", _BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(data) + 1)[starts])


def word_spans(text: str | bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the bytes of ``text``."""
    data = np.frombuffer(text.encode() if isinstance(text, str) else text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2], data


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; of all words if there are fewer, none without words."""
    size = min(size, len(words))
    if size == 0:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(3) + words[k : k + n])
    return out
