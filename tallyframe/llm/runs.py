"""Periodic runs of words: stretches in which the same few words repeat over and over.

Texts are searched in blocks, each with one enhanced suffix array (suffixes, ranks and lengths
of common prefixes). For every interval of suffixes that share a prefix of some length, the
members of its smaller part are tested: if the suffix that many words further on, or back, lies in the other
part, a word sequence stands there twice in a row and doesn't go on. Rotating such a square to
the left gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.columns import beside, numbered

#: Texts searched together: no further text after so many bytes.
BYTES = 1 << 20


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The suffix array, its inverse, and for k = 0, 1, ... numbers that tell stretches of 2^k symbols apart.

    All suffixes must differ within the array, as they do when the last symbol is unique.
    """
    n, levels = len(symbols), [symbols]
    while True:
        step, rank = 1 << len(levels) - 1, levels[-1]
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        ranked = pair[order]
        number = np.zeros(n, np.int64)
        number[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if number[order[-1]] == n - 1:
            return order, number, levels
        levels.append(number)


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many symbols agree from ``a`` and ``b`` on (``way`` 1) or before them (-1)."""
    a, b, n, length = a.copy(), b.copy(), len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        x, y = (a, b) if way > 0 else (a - step, b - step)
        fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + step <= n)
        same = np.zeros(len(a), bool)
        same[fits] = levels[k][x[fits]] == levels[k][y[fits]]
        a, b, length = a + way * step * same, b + way * step * same, length + step * same
    return length


def _parts(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, the first and last suffix of its interval."""
    n = len(lcp)
    first, last, open_ = [0] * n, [n] * n, []
    for k, depth in enumerate(lcp):
        while open_ and lcp[open_[-1]] > depth:
            last[open_.pop()] = k
        first[k] = open_[-1] + 1 if open_ else 0
        open_.append(k)
    return np.array(first, np.int64), np.array(last, np.int64)


def find_runs(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in an array whose last symbol is unique.

    A run is at least ``least`` symbols and two periods long, and no neighbouring symbol extends it.
    """
    suffixes, place, levels = suffix_ranks(symbols)
    lcp = _common(levels, suffixes[:-1], suffixes[1:], 1)
    borders = np.flatnonzero(lcp)
    if not len(borders):
        return (np.zeros(0, np.int64),) * 3
    # stretches of suffixes that share a first symbol, each closed off from the next by a zero
    first, last = _parts(lcp.tolist())
    first, last, depth = first[borders], last[borders], lcp[borders]
    # border k parts its interval into the suffixes first..k and k+1..last
    left = borders - first < last - borders - 1
    low, high = np.where(left, first, borders + 1), np.where(left, borders, last)
    other_low, other_high = np.where(left, borders + 1, first), np.where(left, last, borders)
    size = high - low + 1
    squares = []
    # as many members at a time as there are symbols, at least one interval
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + len(symbols), "right")))
        part = np.repeat(np.arange(at, to), size[at:to])
        member = suffixes[low[part] + np.arange(len(part)) - np.repeat(ends[at:to] - size[at:to] - (ends[at - 1] if at else 0), size[at:to])]
        for way in (1, -1):
            twin = member + way * depth[part]
            inside = (twin >= 0) & (twin < len(symbols))
            rank = place[np.where(inside, twin, 0)]
            hit = inside & (rank >= other_low[part]) & (rank <= other_high[part])
            squares.append(np.stack([np.minimum(member, twin)[hit], depth[part][hit]]))
        at = to
    start, period = np.concatenate(squares, axis=1)
    back = _common(levels, start, start + period, -1)
    start, length = start - back, back + 2 * period
    # a run of period q is also found for the multiples of q
    order = np.lexsort((period, length, start))
    order = order[length[order] >= least]
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def _repeats(start: np.ndarray, length: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a run behind its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return np.cumsum(edges)[:n] > 0


def _search(texts: pa.Array, least: int) -> Iterator[tuple[np.ndarray, str]]:
    """For each text its runs, as rows of start, length and period, and the text without repeats."""
    words = [t.encode().split() if t else [] for t in texts.to_pylist()]
    sizes = np.array([len(w) for w in words])
    coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
    ends = np.cumsum(sizes + 1)
    # each text is closed off by a symbol of its own
    symbols = np.zeros(int(ends[-1]), np.int64)
    symbols[ends - 1] = len(coded.dictionary) + np.arange(len(ends))
    inner = np.ones(len(symbols), bool)
    inner[ends - 1] = False
    symbols[inner] = coded.indices.to_numpy(zero_copy_only=False)
    start, length, period = find_runs(symbols, least)
    gone = _repeats(start, length, period, len(symbols))
    cuts = np.searchsorted(start, np.concatenate([[0], ends]))
    for own, end, a, b in zip(words, ends, cuts, cuts[1:]):
        begin = end - len(own) - 1
        if a < b:
            own = [w for w, x in zip(own, gone[begin:end - 1]) if not x]
        order = a + np.lexsort((period[a:b], start[a:b]))
        yield np.stack([start[order] - begin, length[order], period[order]], axis=1), b" ".join(own).decode()


def periodic_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """``docs`` with a struct column ``periodic``: runs and collapsed.

    ``runs`` lists start, length and period, in words from 0, of every stretch that repeats itself
    with that smallest period at least twice over ``least`` or more words; the longest such stretch
    counts, in order of start and period. ``collapsed`` is the text, one space between words, with
    only the first period of each run. NULL, empty and blank texts have no runs and an empty
    ``collapsed``. Repeated rows repeat their result, an empty table gives an empty one, and an
    input column called ``periodic`` is replaced. Texts are searched whole, however long.
    """
    rows = numbered(docs)
    body = f"_{docs.columns.index(text)}"
    found = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[body]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES)))
                piece = batch.slice(at, to - at)
                runs, texts = zip(*_search(piece[body], least))
                flat = np.concatenate(runs)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(r) for r in runs])]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in flat.T], fields=list(entry)))
                yield pa.RecordBatch.from_arrays([*piece.columns, listed, pa.array(texts, pa.string())], [*piece.schema.names, "runs", "collapsed"])
                at = to

    return rows.mapInArrow(search, found).select(*beside(docs, "periodic"), F.struct("runs", "collapsed").alias("periodic"))
