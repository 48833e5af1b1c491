"""Split a corpus into a fixed number of shards of near equal bytes.

Equal texts stay together: they form one atomic group. Groups are put in the order of
their text's hash, neighbours are summed into the units of a fixed-length histogram, and
the histogram is cut into contiguous shards. A binary search finds the smallest capacity
for which filling shards greedily needs no more shards than there are; the cuts then stay
within that capacity and as near to the mean as the units allow. A unit larger than a
fair share (one text copied very often) gets a shard of its own, and the rest is split
over the shards left.

The driver sees the histogram only, at most ``2 ** UNIT_BITS`` sums at any corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNIT_BITS = 16


def _needed(sums: list[int], capacity: int, at: int = 0) -> int:
    """Shards that greedy filling up to ``capacity`` takes from ``at`` on; ``sums`` are prefix sums."""
    shards = 0
    while at < len(sums) - 1:
        at = bisect_right(sums, sums[at] + capacity) - 1
        shards += 1
    return shards


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends (exclusive) of at most ``shards`` contiguous runs of ``sizes`` whose largest
    sum is the smallest possible."""
    sums = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), sums[-1]
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if _needed(sums, mid) <= shards else (mid + 1, high)
    ends, at = [], 0
    for left in range(shards, 0, -1):
        if at == len(sizes):
            break
        # Cut nearest to the mean of what is left, inside the capacity, and late enough
        # for the remaining shards to hold the rest.
        most = bisect_right(sums, sums[at] + low) - 1
        aim = sums[at] + (sums[-1] - sums[at]) / left
        end = min(max(bisect_left(sums, aim), at + 1), most)
        if end - 1 > at and aim - sums[end - 1] < sums[end] - aim:
            end -= 1
        while end < most and _needed(sums, low, end) > left - 1:
            end += 1
        ends.append(end)
        at = end
    return ends


def plan_shards(units: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """From ``(unit, size)`` in unit order: units with a shard of their own, and the first
    unit of each further contiguous shard. Own shards are numbered first."""
    own: dict[int, int] = {}
    rest = list(units)
    while len(own) < shards - 1 and rest:
        unit, size = max(rest, key=lambda x: (x[1], -x[0]))
        if size * (shards - len(own)) <= sum(s for _, s in rest):
            break
        own[unit] = len(own)
        rest.remove((unit, size))
    ends = minimax_cuts([s for _, s in rest], shards - len(own))
    return own, [rest[e][0] for e in ends if e < len(rest)]


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row of ``docs(doc_id, text)`` a shard and a slot in it.

    Returns ``doc_id, size, text_crc32, shard, slot``: the size is the text's UTF-8
    bytes plus 8, slots are gapless from 0. A null text counts as an empty one. Repeated
    rows and rows without an id are placed like any other; slots of equal ids are in no
    fixed order. An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - UNIT_BITS).cast("int").alias("unit"))
    units = sorted((r["unit"], r["size"]) for r in
                   sized.groupBy("unit").agg(F.sum("size").alias("size")).collect())
    own, starts = plan_shards(units, shards)
    unit = F.col("unit")
    shard = F.lit(len(own))
    for start in starts:
        shard = shard + (unit >= start).cast("int")
    for hot, number in own.items():
        shard = F.when(unit == hot, number).otherwise(shard)
    # Slots: each shard is dealt into cells by id, so no task numbers a whole shard; a
    # cell's first slot is the count of the cells before it.
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = sized.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                          F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(cells)).cast("int").alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id")) - 1
    return (placed.withColumn("at", in_cell).join(F.broadcast(first), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot")))
