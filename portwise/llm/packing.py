"""Packs pieces of text into as few training sequences as possible.

Only lengths matter to a packing, so the plan is made on the count of pieces per length, which is as
small for a huge corpus as for a tiny one. Bin completion: take the longest piece left, enumerate
undominated fillings of the space beside it, and repeat the best for as long as its lengths last. The
best-fit filling is the first incumbent; branches that can't waste less than the incumbent are cut.
Where the plan needs more sequences than the lengths add up to, its last sequences are packed anew by
branching over the fillings of one sequence after another, within the waste that one sequence less allows.
Spark then numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwise.session import scratch_path

MAX_TOKENS = 2048
MAX_NODES = 5_000
MOST_BESIDE = 6

#: So many sequences at the end of a plan are packed anew, in at most so many steps of the search.
LAST = 40
MAX_STEPS = 200_000

#: Pieces of one length are numbered in parts of about this many rows, in at least ``LEAST_PARTS`` parts.
ROWS_PER_PART = 1_000_000
LEAST_PARTS = 64

Fillings = list[tuple[list[int], int]]


@dataclass(frozen=True)
class Run:
    """Pieces of one length with ranks from ``first`` to before ``last``, ``each`` per sequence."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def fill(counts: list[int], fits: list[int], space: int, most: int, nodes: int = MAX_NODES) -> list[int]:
    """Lengths, longest first, of at most ``most`` pieces that waste least of ``space``.

    ``fits[s]`` is the longest length left of at most ``s``, or 0.
    """
    best: list[int] = []
    least, taken = space, []
    left = nodes

    def search(room: int, longest: int, more: int) -> None:
        nonlocal best, least, left
        if room < least:
            best, least = taken.copy(), room
        length = fits[min(room, longest)]
        while length and more and least and left > 0 and room - more * length < least:
            left -= 1
            if counts[length] > taken.count(length):
                taken.append(length)
                search(room - length, length, more - 1)
                taken.pop()
            length = fits[length - 1]

    search(space, space, most)
    return best


def plan_packing(lengths: dict[int, int], capacity: int, most_beside: int) -> Fillings:
    """Fillings, and how many sequences get each, for so many pieces of each length."""
    counts = [0] * (capacity + 1)
    for length, n in lengths.items():
        counts[length] = n
    fits, plan = [0] * (capacity + 1), []
    for s in range(1, capacity + 1):
        fits[s] = s if counts[s] else fits[s - 1]
    while longest := fits[capacity]:
        counts[longest] -= 1
        beside = fill(counts, fits, capacity - longest, most_beside)
        counts[longest] += 1
        while fits[room := capacity - longest - sum(beside)]:  # what the search leaves, best fit takes
            length = fits[room]
            while length and counts[length] <= beside.count(length) + (length == longest):
                length = fits[length - 1]
            if not length:
                break
            beside.append(length)
        filling = [longest, *beside]
        each = Counter(filling)
        times = min(counts[x] // n for x, n in each.items())
        plan.append((filling, times))
        for length, n in each.items():
            counts[length] -= n * times
            if not counts[length]:
                for s in range(length, capacity + 1):
                    if fits[s] != length:
                        break
                    fits[s] = fits[length - 1]
    return plan


def pack_within(lengths: Counter[int], capacity: int, sequences: int, steps: int = MAX_STEPS) -> list[list[int]] | None:
    """Fillings of at most so many sequences that hold all pieces; None if there are none, or none is found in time."""
    failed: dict[tuple, int] = {}
    left = steps

    def fillings(rest: list[tuple[int, int, int]], at: int, room: int, spare: int, skipped: int) -> Iterator[list[int]]:
        """Choices from ``rest[at:]`` that waste at most ``spare`` and leave no room for a piece left out."""
        nonlocal left
        for i in range(at, len(rest)):
            left -= 1
            length, n, total = rest[i]
            if left < 0 or room - total > spare:
                return
            for k in range(min(n, room // length), 0, -1):
                for more in fillings(rest, i + 1, room - k * length, spare, length if k < n else skipped):
                    yield [length] * k + more
            skipped = length
        if room <= spare and room < skipped:
            yield []

    def search(counts: Counter[int], spare: int) -> list[list[int]] | None:
        if not counts:
            return []
        state = tuple(sorted(counts.items(), reverse=True))
        if failed.get(state, -1) >= spare:
            return None
        longest = state[0][0]
        rest, total = [], 0  # lengths, their counts, and the tokens from each length down
        for length, n in reversed(state):
            n -= length == longest
            total += length * n
            if n:
                rest.insert(0, (length, n, total))
        for beside in fillings(rest, 0, capacity - longest, spare, capacity + 1):
            filling = [longest, *beside]
            found = search(counts - Counter(filling), spare - capacity + sum(filling))
            if found is not None:
                return [filling, *found]
        failed[state] = spare
        return None

    spare = sequences * capacity - sum(x * n for x, n in lengths.items())
    return search(lengths, spare) if spare >= 0 else None


def best_plan(lengths: dict[int, int], capacity: int) -> Fillings:
    """The packing with the fewest sequences of wider and wider searches, up to the lower bound."""
    bound = -(-sum(k * n for k, n in lengths.items()) // capacity)
    size = lambda plan: sum(times for _, times in plan)
    best = None
    for most_beside in (MOST_BESIDE, 3, 2, 1):
        found = plan_packing(lengths, capacity, most_beside)
        if best is None or size(found) < size(best):
            best = found
        if size(best) == bound:
            break
    while size(best) > bound:
        kept, last = best.copy(), []
        while kept and len(last) < LAST:
            filling, times = kept.pop()
            taken = min(times, LAST - len(last))
            last += [filling] * taken
            if taken < times:
                kept.append((filling, times - taken))
        fewer = pack_within(Counter(x for filling in last for x in filling), capacity, len(last) - 1)
        if fewer is None:
            break
        best = kept + [(filling, 1) for filling in fewer]
    return best


def place_runs(plan: Fillings) -> list[Run]:
    """The runs of pieces of each length that fill the sequences of a plan."""
    used, runs, sequence = Counter(), [], 0
    for filling, times in plan:
        offset = 0
        for length, n in Counter(filling).items():
            runs.append(Run(length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return runs


def pack(pieces: DataFrame, length: str, keys: list[str], capacity: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``length`` names a column from 1 to ``capacity``; ``keys`` tell pieces apart. The pieces are
    written to the shared folder once, so pass ids or checksums along only when they are wanted. An
    empty table stays empty. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    row = F.struct(*[pieces[f"`{c}`"] for c in pieces.columns if c not in ("sequence_id", "offset")])
    turn = reduce(lambda a, b: F.xxhash64(a, b), [F.col(f"row.`{k}`") for k in keys], F.lit(7))
    pieces.select(row.alias("row")).select(
        "row", F.col(f"row.`{length}`").cast("int").alias("len"), turn.alias("turn")
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    parts = max(LEAST_PARTS, stored.count() // ROWS_PER_PART)
    stored = stored.withColumn("part", F.pmod("turn", F.lit(parts)))
    groups = stored.groupBy("len", "part").count()
    before = Window.partitionBy("len").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("len", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    totals = {r["len"]: r["n"] for r in groups.groupBy("len").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(
        [(r.length, r.first, r.last, r.each, r.sequence, r.offset) for r in place_runs(best_plan(totals, capacity))],
        "run_len int, first long, last long, each long, sequence long, at long",
    )
    order = Window.partitionBy("len", "part").orderBy(*[F.col(f"row.`{k}`") for k in keys])
    ranked = stored.withColumn("rank", F.row_number().over(order)).join(starts, ["len", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before") - 1
    )
    rank: Column = F.col("rank") - F.col("first")
    placed = ranked.join(  # at most a few runs per length
        F.broadcast(runs),
        (F.col("len") == F.col("run_len")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
    )
    return placed.select(
        "row.*",
        (F.col("sequence") + F.floor(rank / F.col("each"))).alias("sequence_id"),
        (F.col("at") + rank % F.col("each") * F.col("len")).alias("offset"),
    )
