"""Best-fit packing of token runs into sequences of a fixed length, by linear grouping.

Only the histogram of lengths (at most one entry per possible length) is planned on the driver:

1. Large lengths are split into groups of equal cardinality and rounded up to the longest of
   their group, which leaves few sizes.
2. Configurations of these sizes are chosen, the fullest first, each used as often as its groups
   allow.
3. The rounded sizes are replaced by the actual lengths, which frees some room.
4. Small lengths go, longest first, where they leave the least room.

This is planned for each of a few limits between small and large; the plan with the fewest
sequences is used.  Every step handles all runs of equal length at once, so the plan's size doesn't grow with the
number of documents.  The cluster then gives each run its number among those of its length and
looks up its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedfold.llm.bpe import PairIndexEncoder, vocabulary_json
from feedfold.llm.text import WordIds, id_and_text, text_blocks

CAPACITY = 4096
END_ID = 1
SIZE_GROUPS = 200
SMALL_SHARES = (2, 3)  # runs of up to a so-manieth of a sequence count as small
SHARD_ROWS = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, spec: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut what is longer than ``capacity``.

    A null or empty text gives one piece that holds only the end id.  Repeated rows give their
    pieces each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(PairIndexEncoder(shared.value).encode)
        for block in text_blocks(batches):
            bounds, ids = word_ids(block["text"])
            rows = []
            for doc_id, a, b in zip(block["doc_id"].to_pylist(), bounds, bounds[1:], strict=False):
                tokens = np.append(ids[a:b], end_id).astype("<u4")
                rows += [(doc_id, i // capacity, i, min(capacity, len(tokens) - i),
                          zlib.crc32(tokens[i:i + capacity])) for i in range(0, len(tokens), capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()),
                     strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs).mapInArrow(run, PIECES)


@dataclass
class Plan:
    """Places for runs, and the sequences that still have room.

    A place says: of the runs of ``length``, those numbered from ``first`` up to ``last`` go to the
    sequences from ``sequence`` on, ``each`` to a sequence, from ``offset`` on.
    """

    capacity: int
    sequences: int = 0
    places: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    taken: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    rooms: list[int] = field(default_factory=list)  # sorted rooms, each with its sequences in ``open``
    open: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def put(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        first = self.taken[length]
        self.taken[length] = first + count
        self.places.append((length, first, first + count, each, sequence, offset))

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self.open[room]:
                insort(self.rooms, room)
            self.open[room].append((sequence, count))

    def best_fit(self, length: int, count: int) -> None:
        """Put ``count`` runs of one length where they leave the least room."""
        while count:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                sequence, free = self.open[room].pop()
                if not self.open[room]:
                    self.rooms.pop(at)
            else:
                room = self.capacity
                free = -(-count // (room // length))
                sequence, self.sequences = self.sequences, self.sequences + free
            each = room // length
            full = min(free, count // each)
            offset = self.capacity - room
            if full:
                self.put(length, full * each, each, sequence, offset)
                self.leave(room - each * length, sequence, full)
                count -= full * each
            if full < free and count:  # fewer are left than one more sequence takes
                self.put(length, count, count, sequence + full, offset)
                self.leave(room - count * length, sequence + full, 1)
                full, count = full + 1, 0
            self.leave(room, sequence + full, free - full)


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Which groups, the largest left always among them, fill a sequence best; one entry per run."""
    lead = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[lead]
    via = np.full(room + 1, -1)  # the group whose run was added last to reach this sum
    via[0] = len(sizes)
    for i in range(lead, len(sizes)):
        for _ in range(min(left[i] - (i == lead), room // sizes[i])):
            fresh = np.flatnonzero((via[:-sizes[i]] >= 0) & (via[sizes[i]:] < 0)) + sizes[i] \
                if sizes[i] <= room else np.array([], int)
            if len(fresh) == 0:
                break
            via[fresh] = i
    total, chosen = int(np.flatnonzero(via >= 0)[-1]), [lead]
    while total:
        chosen.append(int(via[total]))
        total -= sizes[chosen[-1]]
    return chosen


def plan_places(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = SIZE_GROUPS) -> Plan:
    """Places for all runs, given how many there are of each length from 1 to ``capacity``."""
    return min((_plan(histogram, capacity, groups, capacity // share) for share in SMALL_SHARES),
               key=lambda plan: plan.sequences)


def _plan(histogram: dict[int, int], capacity: int, groups: int, small: int) -> Plan:
    """Places by linear grouping, where lengths of up to ``small`` are best-fitted at the end."""
    plan = Plan(capacity)
    large = [(n, histogram[n]) for n in sorted(histogram, reverse=True) if n > small]
    share = max(1, -(-sum(count for _, count in large) // groups))
    queues: list[list[list[int]]] = []  # per group: [length, runs left], longest first
    room = 0
    for length, count in large:
        while count:
            if not room:
                queues.append([])
                room = share
            part = min(count, room)
            queues[-1].append([length, part])
            count, room = count - part, room - part
    sizes = [queue[0][0] for queue in queues]
    left = [sum(n for _, n in queue) for queue in queues]
    while any(left):
        chosen = _fullest(sizes, left, capacity)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        for i in chosen:
            left[i] -= times
        while times:  # as long as the actual lengths stay the same
            heads = []
            for i in chosen:
                heads.append(next(x for x in queues[i] if x[1] > sum(x is h for h in heads)))
            same = min([times, *(h[1] // sum(h is x for x in heads) for h in heads)])
            offset = 0
            for head in heads:
                plan.put(head[0], same, 1, plan.sequences, offset)
                offset += head[0]
                head[1] -= same
            plan.leave(capacity - offset, plan.sequences, same)
            plan.sequences += same
            times -= same
            for i in set(chosen):
                queues[i] = [x for x in queues[i] if x[1]]
    for length in sorted((n for n in histogram if n <= small), reverse=True):
        plan.best_fit(length, histogram[length])
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to runs of 1 to ``capacity`` tokens.

    ``pieces`` is read several times: pass a checkpointed or stored table.  Runs of one length,
    however many, are numbered in shards of bounded size.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_places(histogram, capacity)
    places = spark.createDataFrame(
        plan.places, "length long, first long, last long, each long, sequence long, begin long")
    shards = 1 + sum(histogram.values()) // SHARD_ROWS
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = (sharded.groupBy("length", "shard").count()
              .select("length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (sharded.withColumn("number", F.row_number().over(within) - 1)
                .join(before, ["length", "shard"])
                .withColumn("number", F.col("number") + F.col("before")))
    place = F.broadcast(places.withColumnRenamed("length", "of"))  # its size depends on capacity alone
    step = F.col("number") - F.col("first")
    return (numbered.join(place, (F.col("length") == F.col("of")) & (F.col("number") >= F.col("first"))
                          & (F.col("number") < F.col("last")))
            .select(*pieces.columns,
                    (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("begin") + step % F.col("each") * F.col("length")).cast("long").alias("offset")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in as few sequences as possible."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents; the pieces are checkpointed, since packing reads them again."""
    return pack(token_pieces(docs, vocabulary_json()).checkpoint())
