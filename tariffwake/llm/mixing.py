"""Interleaves sources so that every stretch of the output has the target mix.

Each source is cut into blocks of rows. Time is divided into slots of one block.
A source with weight w gets its i-th block between slot i/w, the release time,
and slot (i+1)/w, the deadline; the released block with the earliest deadline
goes next. At any time a source is then less than one block away from its
weight. The schedule repeats after a frame of ``FRAME`` slots, so it is worked
out once and looked up for all blocks.

A source that has run out leaves its slots empty and the others go on in their
proportions. No row is dropped or repeated. A null source is one of its own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FRAME = 1000
LANES = 200
BUCKET_BLOCKS = 10


def shares(weights: list[float], frame: int = FRAME) -> list[int]:
    """Whole slots per frame, at least one each, as close to the weights as they can be."""
    total = sum(weights)
    exact = [w / total * frame for w in weights]
    slots = [max(1, int(x)) for x in exact]
    while (rest := frame - sum(slots)) != 0:
        step = 1 if rest > 0 else -1
        i = max((i for i, n in enumerate(slots) if n + step > 0), key=lambda i: step * (exact[i] - slots[i]))
        slots[i] += step
    return slots


def schedule(slots: list[int]) -> list[list[int]]:
    """For each source, the slots of one frame in which its blocks go."""
    frame = sum(slots)
    releases = sorted((i * frame // n, -(-(i + 1) * frame // n), source) for source, n in enumerate(slots) for i in range(n))
    placed: list[list[int]] = [[] for _ in slots]
    ready: list[tuple[int, int]] = []
    at = 0
    for slot in range(frame):
        while at < frame and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        placed[heapq.heappop(ready)[1]].append(slot)
    return placed


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 1000) -> DataFrame:
    """``docs`` in mixed order, with ``mix_slot`` (the block's slot) and ``mix_place`` (the row's place in it).

    Without ``weights``, a source weighs as the square root of its rows. Sources
    without a weight, and those beyond the ``LANES`` largest, share one lane.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("mix_slot", "mix_place")]
    rows = docs.select(F.struct(*columns).alias("row"), F.col("source").alias("name"), F.xxhash64(*columns).alias("hash"))
    found = rows.groupBy("name").count()
    if weights is not None:
        found = found.filter(F.col("name").isin(list(weights)))
    lanes = found.orderBy(F.desc("count"), "name").limit(LANES).collect()
    total = docs.count()
    rest = total - sum(lane["count"] for lane in lanes)
    names = [(i, lane["name"], lane["count"]) for i, lane in enumerate(lanes)]
    weigh = [weights[lane["name"]] if weights is not None else lane["count"] ** 0.5 for lane in lanes]
    if rest or not names:
        weigh.append(max(1e-9, 1 - sum(weigh)) if weights is not None else max(rest, 1) ** 0.5)
    sizes = [n for *_, n in names] + [rest] * (len(weigh) - len(names))
    plan = [(i, -(-n // (block_rows * BUCKET_BLOCKS)) or 1, slots) for i, (n, slots) in enumerate(zip(sizes, schedule(shares(weigh)), strict=True))]
    plan = F.broadcast(spark.createDataFrame(plan, "lane int, buckets bigint, slots array<int>"))
    lane_of = F.broadcast(spark.createDataFrame([(i, name) for i, name, _ in names], "lane int, lane_name string"))

    # A source's rows get a random order by their hash, in buckets that no single task must hold together.
    rows = rows.join(lane_of, F.col("name").eqNullSafe(F.col("lane_name")), "left").withColumn("lane", F.coalesce("lane", F.lit(len(names))))
    rows = rows.join(plan, "lane").withColumn("bucket", F.floor(F.shiftrightunsigned("hash", 33) / F.lit(1 << 31) * F.col("buckets")))
    before = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("lane", "bucket").count().select("lane", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.row_number().over(Window.partitionBy("lane", "bucket").orderBy("hash")) - 1
    rows = rows.join(starts, ["lane", "bucket"]).withColumn("number", number)
    block, share = F.floor(F.col("number") / block_rows), F.size("slots")
    slot = F.floor(block / share) * FRAME + F.get("slots", (block % share).cast("int"))
    mixed = rows.select("row", slot.alias("mix_slot"), (F.col("number") % block_rows).alias("mix_place"))
    return mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place").select("row.*", "mix_slot", "mix_place")
