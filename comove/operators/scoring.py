"""Scoring ETFs for whole portfolios without a row for each holding and similar ETF.

A holding resembles a large share of all ETFs, so such rows grow with the
holdings times the ETFs. Here a portfolio's symbols are gathered in one row, and
the index, about 150 bytes a series, goes to every task. A task works out the
distances for a block of ETFs at a time and sums them up for each portfolio, so
only the holdings are shuffled, once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.columns import ETF
from comove.operators.similarity import _packed

#: Symbols that a task scores together, and the distances that it holds at once.
GROUP_SYMBOLS = 400_000
BLOCK_CELLS = 4_000_000
#: Distances that are summed up at once: few enough for a core's cache.
_SUM_CELLS = 250_000
#: Means that are further apart than this keep their order when rounded to 4 places.
_ROUNDING = 1.01e-4
_SCORES = "portfolio_id long, scores array<struct<mean double, etf_ticker string, n_matched long>>"


class _Index:
    """The series of an index as arrays: bits, signature, and a group whose ETFs are closed to its holders."""

    def __init__(self, series: pa.Table):
        self.ticker = series["ticker"].combine_chunks()
        self.source = np.array(series["source"].to_pylist(), dtype=object)
        words = series["words"].combine_chunks()
        lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        table = np.zeros((len(series), lengths.max(initial=0)), dtype=np.int64)
        table[np.arange(table.shape[1]) < lengths[:, None]] = words.flatten().to_numpy()
        self.words = table
        self.signature = np.array(series["signature"].to_pylist(), dtype=np.int64).reshape(len(series), -1)
        self.group = pc.fill_null(series["closes"], 0).to_numpy() if "closes" in series.column_names else None
        self.etfs = np.flatnonzero(self.source == ETF)

    def bits(self, at: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.words[at].view(np.uint8), axis=1).astype(np.float32)

    def places(self, symbols: pa.Array, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The series that the symbols stand for, and their owners, in the owners' order."""
        found = []
        for source in set(self.source):
            own = np.flatnonzero(self.source == source)
            at = pc.fill_null(pc.index_in(symbols, value_set=self.ticker.take(pa.array(own))), -1).to_numpy()
            found.append((own[at[at >= 0]], owner[at >= 0]))
        series, owners = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(owners, kind="stable")
        return series[order], owners[order]

    def distances(self, held: np.ndarray, etfs: np.ndarray, max_distance: float) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distances of each held series and ETF, 0 where they aren't similar, and where they are."""
        b = self.bits(etfs)
        distance, similar = np.zeros((len(held), len(etfs))), np.zeros((len(held), len(etfs)), dtype=np.float32)
        for at in range(0, len(held), 512):
            rows = slice(at, at + 512)
            a = self.bits(held[rows])
            both = (a @ b.T).astype(np.float64)
            apart = 1.0 - both / (a.sum(axis=1)[:, None].astype(np.float64) + b.sum(axis=1) - both)
            met = np.zeros(apart.shape, dtype=bool)
            for x, y in zip(self.signature[held[rows]].T, self.signature[etfs].T, strict=True):
                met |= x[:, None] == y
            met &= apart < max_distance
            distance[rows], similar[rows] = np.where(met, apart, 0.0), met
        return distance, similar


def _score(index: _Index, ids: pa.Array, symbols: pa.Array, owner: np.ndarray, max_distance: float,
           top_n: int | None) -> Iterator[pa.RecordBatch]:
    """Mean distance and matches of each portfolio's ETFs; with ``top_n``, of those that can be among its best."""
    series, owners = index.places(symbols, owner)
    if not len(series):
        return
    who, starts, sizes = np.unique(owners, return_index=True, return_counts=True)
    # The largest portfolios first, so those that have a k-th series come first too.
    order = np.argsort(-sizes, kind="stable")
    who, sizes = who[order], sizes[order]
    ends = np.cumsum(sizes)
    series = series[np.repeat(starts[order] - ends + sizes, sizes) + np.arange(len(series))]
    starts = ends - sizes
    held, row = np.unique(series, return_inverse=True)
    best = np.full((len(who), top_n or 0), np.inf)
    width = max(1, BLOCK_CELLS // len(held))
    kept = []
    for block in range(0, len(index.etfs), width):
        etfs = index.etfs[block:block + width]
        distance, similar = index.distances(held, etfs, max_distance)
        column = np.full(len(index.source), -1)
        column[etfs] = np.arange(len(etfs))
        first = 0
        while first < len(who):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SUM_CELLS // len(etfs), "right")))
            mine = slice(starts[first], ends[last - 1])
            mean, n = distance[row[starts[first:last]]], similar[row[starts[first:last]]]
            for k in range(1, sizes[first]):
                more = row[starts[first:first + int(np.searchsorted(-sizes[first:last], -k))] + k]
                mean[:len(more)] += distance[more]
                n[:len(more)] += similar[more]
            with np.errstate(divide="ignore", invalid="ignore"):
                mean /= n
            mean[n == 0] = np.inf
            holder = np.repeat(np.arange(last - first), sizes[first:last])
            own = column[series[mine]]
            mean[holder[own >= 0], own[own >= 0]] = np.inf
            if index.group is not None:
                closed = np.zeros((last - first, index.group.max() + 1), dtype=bool)
                closed[holder, index.group[series[mine]]] = True
                closed[:, 0] = False
                mean[closed[:, index.group[etfs]]] = np.inf
            wanted = mean < np.inf
            if top_n:
                best[first:last] = np.partition(np.hstack([best[first:last], mean]), top_n - 1)[:, :top_n]
                wanted &= mean <= best[first:last].max(axis=1)[:, None] + _ROUNDING
            i, j = np.nonzero(wanted)
            found = (i + first, etfs[j], mean[i, j], n[i, j].astype(np.int64))
            if top_n:
                kept.append(found)
            else:
                yield _rows(index, ids, who, *found)
            first = last
    if kept:
        i, etf, mean, n = (np.concatenate(x) for x in zip(*kept, strict=True))
        within = np.flatnonzero(mean <= best.max(axis=1)[i] + _ROUNDING)
        at = within[np.argsort(i[within], kind="stable")]
        yield _rows(index, ids, who, i[at], etf[at], mean[at], n[at])


def _rows(index: _Index, ids: pa.Array, who: np.ndarray, i: np.ndarray, etf: np.ndarray, mean: np.ndarray,
          n: np.ndarray) -> pa.RecordBatch:
    """One row for each portfolio, with its ETFs as a list."""
    at, starts = np.unique(i, return_index=True)
    scores = pa.StructArray.from_arrays([pa.array(mean), index.ticker.take(pa.array(etf)), pa.array(n)], ["mean", "etf_ticker", "n_matched"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(i)), pa.int32()), scores)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(who[at])), lists], ["portfolio_id", "scores"])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The portfolios in groups of about ``GROUP_SYMBOLS`` symbols."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch["symbols"].flatten())
        if size >= GROUP_SYMBOLS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _scorer(shared, max_distance: float, top_n: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(shared.value)
        for group in _grouped(batches):
            lists = group["symbols"].combine_chunks()
            owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            yield from _score(index, group["portfolio_id"].combine_chunks(), lists.flatten(), owner, max_distance, top_n)

    return score


def symbol_lists(holdings: DataFrame) -> DataFrame:
    """``portfolio_id, symbols``: the distinct upper-cased tickers of each portfolio that has any.

    If ``holdings`` has a column ``bucket``, which must depend on the portfolio
    only, portfolios stay in the tasks that their buckets were dealt to.
    """
    keys = [c for c in ("bucket", "portfolio_id") if c in holdings.columns]
    lists = holdings.where(F.col("ticker").isNotNull()).groupBy(*keys).agg(F.collect_set(F.upper("ticker")).alias("symbols"))
    return lists.select("portfolio_id", "symbols")


def etf_lists(holdings: DataFrame, sig: DataFrame, max_distance: float, top_n: int | None = None) -> DataFrame:
    """``portfolio_id, scores``: each portfolio's similar ETFs that it doesn't hold, with mean distance and matches.

    With ``top_n``, one row for each portfolio, with at least its ``top_n``
    nearest ETFs by rounded mean. Without it, all of them, in one or more rows.
    If ``sig`` has a column ``closes``, a small number, a portfolio gets no ETF
    with the same number as a series that it holds; 0 and null close nothing.
    """
    columns = [c for c in ("ticker", "source", "words", "signature", "closes") if c in [*sig.columns, "words"]]
    shared = sig.sparkSession.sparkContext.broadcast(_packed(sig).select(*columns).toArrow())
    symbols = symbol_lists(holdings).select(F.col("portfolio_id").cast("long").alias("portfolio_id"), "symbols")
    return symbols.mapInArrow(_scorer(shared, max_distance, top_n), _SCORES)
