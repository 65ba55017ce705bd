"""Quality rules: plain limits, then robust multivariate outliers.

Texts are described by counts. Within each group (language and source) the
minimum-covariance-determinant estimate gives the centre and spread of the
bulk of its documents; a document whose transformed counts lie too far from
them, by Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.column import Column

from scorewright.llm.texts import IS_SPACE, cut_lineage, window_hashes, with_text_columns, word_hashes, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,"]] = True


def count_text(text: str) -> tuple[int, ...]:
    """``COUNTS`` of a text.

    Words; their code points; symbols; lines with a word that equal an earlier
    line; words inside a three-word window that the text holds more than once;
    letters A-Z; ASCII marks other than full stop and comma.
    """
    raw = text.encode()
    starts, _, data = word_spans(raw)
    if not len(starts):
        return (0,) * len(COUNTS)
    letters = int(np.count_nonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80)))
    repeated = 0
    if len(starts) > 3:
        windows = window_hashes(word_hashes(raw, fold_case=False), 3)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice = times[which] > 1
        inside = np.zeros(len(starts), dtype=bool)
        for k in range(3):
            inside[k : k + len(twice)] |= twice
        repeated = int(np.count_nonzero(inside))
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    return (
        len(starts),
        letters,
        int(np.count_nonzero(_SYMBOL[data])),
        len(lines) - len(set(lines)),
        repeated,
        int(np.count_nonzero(_CAPITAL[data])),
        int(np.count_nonzero(_MARK[data])),
    )


def with_counts(docs: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    return with_text_columns(docs, [T.StructField(c, T.LongType()) for c in COUNTS], count_text, text_col, keep_text)


def fails_limits(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


#: The transformed statistics. Shares of counts are steadied for short texts and made even by the square root.
VECTOR = (
    "ln(word_chars / nullif(n_words, 0))",
    "sqrt(n_capitals / (word_chars + 100))",
    "sqrt(n_marks / (word_chars + 100))",
    "sqrt(n_symbols / (word_chars + 100))",
    "sqrt(n_dup_lines / (n_words / 10 + 10))",
    "sqrt(n_repeat_words / (n_words + 50))",
)
SIZE = len(VECTOR)


def chi_squared_quantile(z: float, freedom: int) -> float:
    """The quantile of the chi-squared law at normal score ``z`` (Wilson and Hilferty)."""
    return freedom * (1 - 2 / (9 * freedom) + z * (2 / (9 * freedom)) ** 0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under ``precision`` (row by row)."""
    off = [F.col("x")[k] - F.col("centre")[k] for k in range(SIZE)]
    return sum((off[i] * off[j] * F.col("precision")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def _cell(distance: Column) -> Column:
    """Distances in cells that are a twelfth of a doubling wide."""
    return F.least(F.floor(12 * F.log2(distance + 0.01)), F.lit(600)).cast("int")


def _nearest(names: Sequence[str], share: float, floor: float):
    """Centre and precision of the ``share`` of a group's rows in its nearest cells.

    The cell that holds the limit counts in part.
    """
    upper = np.triu_indices(SIZE)

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        n = cells["n"].to_numpy(dtype=float)
        part = np.clip((share * n.sum() - (np.cumsum(n) - n)) / n, 0, 1)
        used = part @ n
        mean = part @ np.stack(cells["sums"]) / used
        products = np.zeros((SIZE, SIZE))
        products[upper] = part @ np.stack(cells["products"]) / used
        cov = products + np.triu(products, 1).T - np.outer(mean, mean)
        precision = np.linalg.inv(cov + floor**2 * np.eye(SIZE)).ravel()
        return cells[list(names)].head(1).assign(centre=[mean], precision=[precision])

    return run


def fit_bulk(
    counted: DataFrame,
    groups: Sequence[str],
    share: float = 0.75,
    steps: int = 4,
    floor: float = 0.05,
    min_rows: int = 50,
) -> DataFrame:
    """Centre, precision and scale of the bulk of each group's documents.

    Starting from medians and quartiles, each step takes the ``share`` of a
    group's rows that lie nearest and estimates mean and covariance anew, which
    never raises the determinant. ``floor`` is the least standard deviation of a
    statistic, so that counts which are nearly always zero don't make every
    exception an outlier. A group under ``min_rows`` rows takes the estimate of
    all rows that share its columns but the last, and so on up to the whole
    table, so every group has one.

    All rows take part. Each step adds rows up by cells of distance before they
    are shuffled, so a group may hold any part of the table.
    """
    names = [f"g{k}" for k in range(len(groups))]
    keys = ["level", *names]

    def levels() -> Column:
        """The groups of a row, from its own (level 0) to the whole table; columns that don't count are null."""
        kept = [[F.when(F.lit(k + up < len(names)), F.col(c)).alias(c) for k, c in enumerate(names)] for up in range(len(names) + 1)]
        return F.inline(F.array(*[F.struct(F.lit(up).alias("level"), *columns) for up, columns in enumerate(kept)]))

    described = counted.where(F.col("n_words") > 0).select(
        *[F.col(f"`{g}`").alias(f"g{k}") for k, g in enumerate(groups)], F.array(*map(F.expr, VECTOR)).alias("x")
    )
    rows = described.select("x", levels())

    def near(state: DataFrame) -> DataFrame:
        state = state.select(*[F.col(k).alias(f"s_{k}") for k in keys], "centre", "precision")
        same = [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in keys]
        return rows.join(state, same).withColumn("distance", _distance())

    quartiles = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(F.col("x")[k], [0.25, 0.5, 0.75], 1000).alias(f"q{k}") for k in range(SIZE)]
    )
    spread = [(F.col(f"q{k}")[2] - F.col(f"q{k}")[0]) / 1.349 for k in range(SIZE)]
    precision = [1 / (spread[i] * spread[i] + floor**2) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]
    state = quartiles.where((F.col("n") >= min_rows) | (F.col("level") == len(names))).select(
        *keys, F.array(*[F.col(f"q{k}")[1] for k in range(SIZE)]).alias("centre"), F.array(*precision).alias("precision")
    )
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    for _ in range(steps):
        cells = near(cut_lineage(state)).groupBy(*keys, _cell(F.col("distance")).alias("cell")).agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(SIZE)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(SIZE) for j in range(i, SIZE)]).alias("products"),
        )
        state = cells.groupBy(*keys).applyInPandas(_nearest(keys, share, floor), f"{kinds}, centre array<double>, precision array<double>")
    # The nearest rows understate the spread: distances are scaled so that their median is the expected one.
    scale = F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / chi_squared_quantile(0.0, SIZE))
    fitted = near(cut_lineage(state)).groupBy(*keys).agg(F.first("centre").alias("centre"), F.first("precision").alias("precision"), scale.alias("scale"))
    fitted = fitted.select(*[F.col(k).alias(f"s_{k}") for k in keys], F.struct("centre", "precision", "scale").alias("fit"))
    # Each group takes the estimate of the lowest level that has one.
    own = described.select(*[F.col(k).alias(f"bulk_{k}") for k in names], *names).distinct()
    own = own.select(*[f"bulk_{k}" for k in names], levels())
    chosen = own.join(fitted, [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in keys])
    return cut_lineage(chosen.groupBy(*[f"bulk_{k}" for k in names]).agg(F.min_by("fit", "level").alias("fit")))


def judge(counted: DataFrame, bulk: DataFrame, groups: Sequence[str], z: float = 6.0) -> DataFrame:
    """``counted`` with ``distance``, ``base_failed`` and ``kept``.

    ``distance`` is null for texts without words, which fail the limits. ``z``
    is the normal score of the distance beyond which a document is an outlier.
    """
    names = [c for c in counted.columns if c.lower() not in ("distance", "base_failed", "kept")]
    scored = counted.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.when(F.col("n_words") > 0, F.array(*map(F.expr, VECTOR))).alias("x"),
        fails_limits().alias("base_failed"),
        *[F.col(f"`{g}`").alias(f"g{k}") for k, g in enumerate(groups)],
    )
    same = [F.col(f"g{k}").eqNullSafe(F.col(f"bulk_g{k}")) for k in range(len(groups))]
    fitted = scored.join(bulk, same, "left").select("row", "base_failed", "x", "fit.*")
    judged = fitted.select("row", "base_failed", (_distance() / F.col("scale")).alias("distance"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_squared_quantile(z, SIZE))
    return judged.select(*[F.col("row")[c].alias(c) for c in names], "distance", "base_failed", kept.alias("kept"))


def judge_documents(docs: DataFrame, groups: Sequence[str] = ("lang", "source"), text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with ``COUNTS``, ``distance``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the limits. Null languages or
    sources form groups of their own; repeated rows are judged alike, and ids
    are not used. Existing columns with the names of new ones are replaced.
    """
    counted = cut_lineage(with_counts(docs, text_col))
    return judge(counted, fit_bulk(counted, groups), groups)


def keep_good_documents(docs: DataFrame, groups: Sequence[str] = ("lang", "source"), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; see :func:`judge_documents` for odd rows."""
    bulk = fit_bulk(cut_lineage(with_counts(docs.select(*dict.fromkeys([text_col, *groups])), text_col)), groups)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = row.select("row", F.col("row")[text_col].alias("text"), *[F.col("row")[g].alias(f"k{k}") for k, g in enumerate(groups)])
    good = judge(with_counts(row), bulk, [f"k{k}" for k in range(len(groups))]).where("kept")
    return good.select(*[F.col("row")[c].alias(c) for c in docs.columns])
