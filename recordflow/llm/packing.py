"""Packing documents into as few fixed-length training sequences as possible.

The pieces are dealt at random into blocks of a few thousand. A block is a
bin-packing problem of its own and is solved by a grouping genetic algorithm:
a child takes whole well-filled sequences from one parent, loses the other
parent's sequences that repeat any of their pieces, and best-fits the pieces
this displaces. Several islands work on each block, in tasks of their own,
and send their best solution on to the next island between epochs. What is
left over in each block's least filled sequence is packed once more, over all
blocks together, so blocks cost next to nothing.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: Pieces in a block: enough that a block's last sequence hardly counts.
BLOCK_PIECES = 5000


def fewest(sizes: list[int], capacity: int) -> int:
    """No packing of ``sizes`` has fewer bins."""
    return max(math.ceil(sum(sizes) / capacity), sum(2 * s > capacity for s in sizes))


def best_fit(bins: list[list[int]], items: list[int], sizes: list[int], capacity: int) -> None:
    """Put each item into the fullest bin that has room for it, or a new one."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r

    def offer(b: int, room: int) -> None:
        nonlocal rooms
        by_room.setdefault(room, []).append(b)
        rooms |= 1 << room

    for b, members in enumerate(bins):
        offer(b, capacity - sum(sizes[i] for i in members))
    for i in items:
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            b, room = len(bins), capacity
            bins.append([i])
        offer(b, room - sizes[i])


def _fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, unevenly filled ones, which leave room to gain."""
    return len(bins), -sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(first: list[list[int]], second: list[list[int]], sizes: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """Inject well-filled bins of ``second`` into ``first`` and repair it."""
    full = sorted(second, key=lambda b: -sum(sizes[i] for i in b))[:max(1, len(second) // 2)]
    injected = rng.sample(full, max(1, len(full) // 2))
    taken = {i for b in injected for i in b}
    child, displaced = [list(b) for b in injected], []
    kept = []
    for b in first:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    if kept:  # the emptiest bin's pieces find new places too
        worst = min(range(len(kept)), key=lambda k: sum(sizes[i] for i in kept[k]))
        displaced += kept.pop(worst)
    child += [list(b) for b in kept]
    displaced.sort(key=lambda i: -sizes[i])
    best_fit(child, displaced, sizes, capacity)
    return child


def evolve(sizes: list[int], capacity: int, elites: list[list[list[int]]], seed: int,
           population: int = 6, generations: int = 40) -> list[list[int]]:
    """The best packing found; at once if a start already has the fewest bins."""
    rng, bound = random.Random(seed), fewest(sizes, capacity)
    people = list(elites)
    while len(people) < population:
        if people and min(map(len, people)) <= bound:
            break
        spread = 0.1 * len(people)
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + spread * rng.random()))
        bins: list[list[int]] = []
        best_fit(bins, order, sizes, capacity)
        people.append(bins)
    rank = lambda bins: _fitness(bins, sizes, capacity)
    people.sort(key=rank)
    for _ in range(generations):
        if len(people[0]) <= bound:
            break
        first, second = rng.sample(people[:population], 2)
        people.append(crossover(first, second, sizes, capacity, rng))
        people = sorted(people, key=rank)[:population]
    return people[0]


def _numbered(bins: list[list[int]], n: int) -> np.ndarray:
    at = np.empty(n, dtype="int32")
    for b, members in enumerate(bins):
        at[members] = b
    return at


def _listed(at: np.ndarray) -> list[list[int]]:
    order = np.argsort(at, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(at[order])) + 1)]


def _pack_round(items: DataFrame, count: int, capacity: int, block_pieces: int, islands: int,
                epochs: int, number: int) -> DataFrame:
    """Pack ``(piece_id, length)`` rows block by block."""
    blocks = max(1, math.ceil(count / block_pieces))
    solved = (items
              .withColumn("block", F.pmod(F.xxhash64("piece_id", F.lit(number)), F.lit(blocks)))
              .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
              .select("block", "island", "piece_id", "length", F.lit(0).alias("sender"),
                      F.lit(-1).alias("bin")))
    columns = "block long, island int, piece_id long, length long, sender int, bin int"

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, island = int(key[0]), int(key[1])
        rows = rows.sort_values(["sender", "piece_id"], kind="stable")
        parts = [part for _, part in rows.groupby("sender")]
        own = parts[0]
        sizes = own["length"].tolist()
        elites = [_listed(p["bin"].to_numpy()) for p in parts if p["bin"].iat[0] >= 0]
        best = evolve(sizes, capacity, elites, seed=block * 1009 + island)
        own = own.assign(bin=_numbered(best, len(own)), sender=0)
        if islands == 1:
            return own
        return pd.concat([own, own.assign(island=(island + 1) % islands, sender=1)])

    for _ in range(epochs):
        solved = solved.groupBy("block", "island").applyInPandas(epoch, columns)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        best = min((part for _, part in rows.groupby("island")), key=lambda p: p["bin"].max())
        best = best.sort_values(["bin", "piece_id"], kind="stable")
        sums = best.groupby("bin")["length"]
        return pd.DataFrame({
            "piece_id": best["piece_id"], "length": best["length"],
            "sequence_id": (best["bin"].astype("int64") + (number << 60)
                            + (int(best["block"].iat[0]) << 24)),
            "offset": sums.cumsum() - best["length"],
            "spare": best["bin"] == sums.sum().idxmin()})

    return (solved.where("sender = 0").groupBy("block")
            .applyInPandas(choose, "piece_id long, length long, sequence_id long, offset long, "
                                   "spare boolean"))


def pack_pieces(pieces: DataFrame, capacity: int = 4096, block_pieces: int = BLOCK_PIECES,
                islands: int = 2, epochs: int = 2) -> DataFrame:
    """Place pieces of up to ``capacity`` tokens in as few sequences as possible.

    ``pieces`` has a unique ``piece_id`` (long) and a ``length`` from 1 to
    ``capacity``. Returns ``piece_id``, ``sequence_id`` and ``offset``, the
    piece's place in its sequence; a sequence has no gaps. No rows give none.
    """
    spark = pieces.sparkSession
    items = pieces.select("piece_id", F.col("length").cast("long").alias("length"))
    count = items.count()
    first = store(_pack_round(items, count, capacity, block_pieces, islands, epochs, 0),
                  fresh_path(spark, "packed-blocks"))
    placed = ["piece_id", "sequence_id", "offset"]
    if count <= block_pieces:
        return first.select(placed)
    spare = first.where("spare").select("piece_id", "length")
    second = _pack_round(spare, spare.count(), capacity, block_pieces, islands, epochs, 1)
    return first.where("not spare").select(placed).unionByName(second.select(placed))


def pack_documents(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`.

    All columns of ``pieces`` stay. They are stored once, so that the documents
    are tokenized once.
    """
    numbered = store(pieces.withColumn("piece_id", F.monotonically_increasing_id()),
                     fresh_path(pieces.sparkSession, "token-pieces"))
    return numbered.join(pack_pieces(numbered, capacity), "piece_id").drop("piece_id")
