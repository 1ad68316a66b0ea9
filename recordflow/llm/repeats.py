"""Stretches of text that repeat themselves, such as a sentence said over and over.

A run is a stretch of words with a period: words that far apart are equal. Runs
are found with a dictionary of basic factors. Each sequence of 1, 2, 4, 8, ...
words gets a number, equal for equal sequences, made from the numbers of its two
halves. Where a sequence of 2h words comes again more than h and at most 2h words
on, and the same holds for its neighbours, these occurrences form an arithmetic
progression whose step is the period of a run. Sequences that occur once take no
part in longer ones, so ordinary text is done after a few lengths.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

#: Texts are searched together until they have about so many words.
BATCH_WORDS = 400_000

_WORDS = re.compile(r"[^ \t-\r]+").findall


def find_runs(words: np.ndarray, least_words: int = 6, least_times: int = 4
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all maximal runs in a sequence of numbers.

    Each run has its smallest period, at least ``least_times`` periods (3 or
    more, so that the factor which shows the period fits in twice) and at least
    ``least_words`` words. They are ordered by start and then period.
    """
    if least_times < 3:
        raise ValueError("a run needs three periods at least")
    n, length = len(words), 1
    names = np.asarray(words, dtype="int64")  # of the factors that start at ``at``
    at = np.arange(n)
    runs = []
    while len(at):
        order = np.argsort(names, kind="stable")
        places, sorted_names = at[order], names[order]
        again = sorted_names[1:] == sorted_names[:-1]
        step = np.zeros(n, dtype="int64")  # to the next occurrence of the same factor
        step[places[:-1][again]] = np.diff(places)[again]
        # Steps up to the factor's length are periods; longer ones wait for longer factors.
        near = at[(step[at] > length // 2) & (step[at] <= length)]
        if len(near):
            breaks = np.flatnonzero((np.diff(near) != 1) | (np.diff(step[near]) != 0))
            first, last = near[np.r_[0, breaks + 1]], near[np.r_[breaks, len(near) - 1]]
            runs.append((first, last - first + length + step[first], step[first]))
        # Number the factors that occur again, and pair each with the one that follows it.
        number = np.full(n + length, -1, dtype="int64")
        repeated = np.r_[again, False] | np.r_[False, again]
        number[places[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        at = at[(number[at] >= 0) & (number[at + length] >= 0)]
        names = number[at] * (n + 1) + number[at + length]
        length *= 2
    if not runs:
        return (np.empty(0, dtype="int64"),) * 3
    starts, lengths, periods = (np.concatenate(part) for part in zip(*runs))
    whole = (lengths >= least_words) & (lengths >= least_times * periods)
    order = np.lexsort((periods[whole], starts[whole]))
    return starts[whole][order], lengths[whole][order], periods[whole][order]


def _keep_first_periods(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by spaces."""
    kept, done = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:first]
        done = max(done, end)
    return " ".join(kept + words[done:])


def periodic_runs(docs: DataFrame, least_words: int = 6, least_times: int = 4) -> DataFrame:
    """Find the runs of each whole ``text`` and collapse them to one period.

    Words are what stands between ASCII white space. Returns ``doc_id``,
    ``n_words``, ``runs`` (an array of ``start``, ``length`` and ``period`` in
    words, counted from 0, by start and then period) and ``collapsed``: the
    words joined by single spaces, without those that a run repeats. A null or
    empty text has no words, no runs and an empty ``collapsed``. Repeated rows
    are searched each, a null ``doc_id`` stays null, and other columns are left
    out.
    """
    run = StructType([StructField(c, IntegerType()) for c in ("start", "length", "period")])
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         StructField("n_words", IntegerType()), StructField("runs", ArrayType(run)),
                         StructField("collapsed", StringType())])

    def search(texts: list[list[str]]) -> tuple[pa.Array, pa.Array, pa.Array]:
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        sizes = np.array([len(words) for words in texts])
        found = np.fromiter((numbers[w] for words in texts for w in words), "int64", sizes.sum())
        # Each text has numbers of its own, so nothing repeats from one to the next.
        found += np.repeat(np.arange(len(texts)), sizes) * len(numbers)
        starts, lengths, periods = find_runs(found, least_words, least_times)
        first = np.r_[0, np.cumsum(sizes)]
        bounds = np.searchsorted(starts, first)
        starts = starts - np.repeat(first[:-1], np.diff(bounds))
        structs = pa.StructArray.from_arrays(
            [pa.array(c.astype("int32")) for c in (starts, lengths, periods)], names=run.names)
        listed = list(zip(starts.tolist(), lengths.tolist(), periods.tolist()))
        collapsed = [_keep_first_periods(words, listed[a:b])
                     for words, a, b in zip(texts, bounds[:-1], bounds[1:])]
        return (pa.array(sizes.astype("int32")),
                pa.ListArray.from_arrays(pa.array(bounds.astype("int32")), structs),
                pa.array(collapsed, pa.string()))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, held = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(_WORDS(text.as_py() or ""))
                held += len(texts[-1])
                if held > BATCH_WORDS or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, row - first), *search(texts)],
                        names=schema.names)
                    first, texts, held = row, [], 0

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(split, schema)
