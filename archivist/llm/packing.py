"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

A document's tokens end with a separator; only documents longer than a
sequence are cut. Pieces are dealt to blocks of a few thousand, which are
packed independently; a block wastes at most part of one sequence. On every
block several islands evolve packings: crossover puts the best-filled
sequences of one packing into another, takes out those that now hold a piece
twice, and best-fits the displaced pieces. Between epochs each island's elite
moves to the next island. Islands are rows, so Spark deals them to its tasks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivist.llm.rows import stored
from archivist.llm.tokens import WordTokenizer

BLOCK_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 10
POPULATION = 4

Bins = list[list[int]]
_ISLANDS = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("pieces", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                      ("elites", pa.list_(pa.list_(pa.int32())))])
_ISLANDS_DDL = "block long, island int, pieces array<long>, lengths array<int>, elites array<array<int>>"


def best_fit(lengths: list[int], items: list[int], capacity: int, bins: Bins) -> Bins:
    """Add `items` to the room in `bins` and to new bins, which start with the longest piece left.

    Room goes to the one or two pieces that fill it exactly, or else to the
    longest piece that fits. The lengths that are left are bits of a number,
    and bits of its mirror image, so both are found without a search.
    """
    left: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in items:
        left[lengths[item]].append(item)
    there = sum(1 << size for size, found in enumerate(left) if found)
    mirror = sum(1 << (capacity - size) for size, found in enumerate(left) if found)

    def take(size: int) -> int:
        nonlocal there, mirror
        item = left[size].pop()
        if not left[size]:
            there ^= 1 << size
            mirror ^= 1 << (capacity - size)
        return item

    def fill(members: list[int], room: int) -> list[int]:
        while room and (fits := there & ((2 << room) - 1)):
            pairs = fits & (mirror >> (capacity - room))
            if room % 2 == 0 and len(left[room // 2]) == 1:
                pairs &= ~(1 << (room // 2))  # one piece is no pair
            size = room if there >> room & 1 else (pairs or fits).bit_length() - 1
            members.append(take(size))
            room -= size
        return members

    full = [fill(list(b), capacity - sum(lengths[i] for i in b)) for b in bins]
    while there:
        size = there.bit_length() - 1
        full.append(fill([take(size)], capacity - size))
    return full


def as_they_come(lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """A packing to start from: pieces in a random order, each into the last bin if it fits."""
    bins, room = [], 0
    for item in rng.sample(range(len(lengths)), len(lengths)):
        if lengths[item] > room:
            bins.append([])
            room = capacity
        bins[-1].append(item)
        room -= lengths[item]
    return bins


def crossover(lengths: list[int], capacity: int, donor: Bins, other: Bins, rng: random.Random) -> Bins:
    """Some of the donor's best-filled bins, the full bins of `other` that share no piece with them, and the rest best-fitted anew."""
    fill = [sum(lengths[i] for i in b) for b in donor]
    good = sorted(range(len(donor)), key=fill.__getitem__, reverse=True)[:max(1, len(donor) // 2)]
    injected = [donor[k] for k in good if rng.random() < 0.5] or [donor[good[0]]]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in other:
        if taken.isdisjoint(b) and sum(lengths[i] for i in b) == capacity:
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(lengths, displaced, capacity, injected + kept)


def fitness(lengths: list[int], bins: Bins) -> tuple[int, int]:
    """Fewer bins first; then room gathered in few bins, which later pieces can use."""
    return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def evolve(lengths: list[int], capacity: int, elites: list[Bins], generations: int, rng: random.Random) -> Bins:
    """The best packing after some generations from `elites` and random packings."""
    least = -(-sum(lengths) // capacity)
    population = elites + [as_they_come(lengths, capacity, rng) for _ in range(POPULATION - len(elites))]
    for _ in range(generations):
        population.sort(key=lambda b: fitness(lengths, b), reverse=True)
        if len(population[0]) <= least:
            break  # no packing can be shorter
        first, second = population[0], population[rng.randrange(1, len(population))]
        population = population[:-2] + [crossover(lengths, capacity, first, second, rng), crossover(lengths, capacity, second, first, rng)]
    return max(population, key=lambda b: fitness(lengths, b))


def token_pieces(docs: DataFrame, tokenizer: str, separator: int, capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length, ids (little-endian unsigned 32-bit).

    Each document is its tokens and the separator; a null text is empty, so
    its only token is the separator. `tokenizer` is a file all tasks can read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordTokenizer(tokenizer), np.uint32(separator).tobytes()
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
            for name, text in zip(names, texts):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    for key, value in zip(rows, (name, piece, at // 4, len(part) // 4, part)):
                        rows[key].append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every island. A packing is stored as the number of each piece's sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                elites = []
                for numbers in row["elites"]:
                    bins: Bins = [[] for _ in range(max(numbers) + 1)]
                    for item, b in enumerate(numbers):
                        bins[b].append(item)
                    elites.append(bins)
                rng = random.Random(f"{row['block']} {row['island']} {epoch}")  # a repeated task gives the same packing
                best = evolve(row["lengths"], capacity, elites, GENERATIONS, rng)
                numbers = [0] * len(row["lengths"])
                for b, items in enumerate(best):
                    for item in items:
                        numbers[item] = b
                yield pa.RecordBatch.from_pylist([row | {"elites": [numbers]}], schema=_ISLANDS)

    return islands.mapInArrow(run, _ISLANDS_DDL)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces`, which has a column `length` from 1 to `capacity`, with sequence_id and offset.

    A sequence holds at most `capacity` tokens, and the offsets in it are
    gapless from 0. Full pieces are sequences of their own.
    """
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    small = pieces.where(F.col("length") < capacity).select("_piece", F.col("length").cast("int").alias("length"))
    blocks = max(1, -(-small.count() // BLOCK_PIECES))
    islands = small.groupBy(F.pmod(F.xxhash64("_piece"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("_piece", "length"))).alias("all")).select(
        "block", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
        F.col("all._piece").alias("pieces"), F.col("all.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        if epoch:
            guests = islands.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("elites").alias("guests"))
            islands = islands.join(guests, ["block", "island"]).withColumn("elites", F.concat("elites", "guests")).drop("guests")
        islands = stored(_epoch(islands.repartition(blocks * ISLANDS, "block", "island"), capacity, epoch), "islands")

    best = islands.groupBy("block").agg(F.min(F.struct(F.array_max(F.col("elites")[0]).alias("last"), "island")).alias("best"))
    chosen = islands.join(best, "block").where(F.col("island") == F.col("best.island"))
    placed = chosen.select("block", F.inline(F.arrays_zip(F.col("pieces"), F.col("lengths"), F.col("elites")[0].alias("bin"))))
    placed = placed.toDF("block", "_piece", "_length", "bin")
    earlier = Window.partitionBy("block", "bin").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("_piece", (F.col("block") * (1 << 20) + F.col("bin")).alias("sequence_id"),
                           F.coalesce(F.sum("_length").over(earlier), F.lit(0)).alias("offset"))
    return pieces.join(placed, "_piece", "left").select(
        *[c for c in pieces.columns if c != "_piece"],
        F.coalesce("sequence_id", -1 - F.col("_piece")).alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"))
