"""Near-duplicate documents: a Jaccard join on five-word shingles through a MinHash LSH forest.

Documents with equal shingle sets form one class, and one document stands for it.  Each tree of
the forest keeps the classes by a row of MinHash values of their sets, as a trie.  Classes that
share a prefix in some tree are candidates.  The prefixes start at full length, which only very
similar texts share, and are shortened tree by tree until pairs at the threshold meet with the
target recall.

The classes below a trie node are sorted together and compared in blocks of bounded size, so a
node that holds a large part of the corpus is shared out over many tasks.  A pair counts at the
first tree where it meets.  Sizes and bit sketches sort out most pairs; whole shingle sets go only
to the blocks where a class has a candidate left, and decide there.  A block gives back one row per
class with its number of links and a class it is connected to, not the pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.text import Memo, id_and_text, text_blocks, word_codes
from feedfold.operators.graph import connected_components

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9995  # of pairs at the threshold
TREES = 16
DEPTH = 8
PART = 1 << 15  # shingles whose MinHash values are taken at once
BLOCK_SETS = 512  # a node with more classes, or more shingles, is compared in several blocks
BLOCK_SHINGLES = 1 << 20
PAIRS = 1 << 16  # pairs compared at once
CODES = 1 << 12  # shingles compared at once
PLACE = ["tree", "node", "low", "high"]  # a trie node and the two of its blocks that meet
NOT_LETTERS = re.compile(r"[\W_]+")
_RANDOM = np.random.default_rng(7)
MULTIPLIERS = _RANDOM.integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
#: Bits of two 128-bit sketches that may differ: 0.1 x 128 are expected at the threshold, and this
#: lies four standard deviations above.
SKETCH_BITS = 26


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: list[str]) -> list[bytes]:
    """Eight bytes for a word's letters and digits in lower case; none if it has none."""
    return [hash_bytes(plain) if (plain := NOT_LETTERS.sub("", word.lower())) else b"" for word in words]


def hash_bytes(word: str) -> bytes:
    data = word.encode()
    value = 0xCBF29CE484222325
    for i in range(0, len(data), 8):
        value = (value ^ int.from_bytes(data[i:i + 8], "little")) * 0x9E3779B97F4A7C15 % (1 << 64)
        value ^= value >> 29
    return value.to_bytes(8, "little")


def shingle_sets(block: pa.RecordBatch, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and each text's bounds in them.

    A text of one to four words is one shingle; a text without words has none.
    """
    bounds, codes, words = word_codes(block["text"])
    known = memo(words)
    filled = np.fromiter(map(len, known), np.int64, len(known)) > 0
    table = np.frombuffer(b"".join(k or bytes(8) for k in known), np.uint64)
    keep = filled[codes]
    hashes = table[codes[keep]]
    ends = np.concatenate([[0], np.cumsum(keep)])[bounds]
    counts = np.diff(ends)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(SHINGLE):
        rolled[:len(hashes) - i] += _mix(hashes[i:] + np.uint64(i))  # what runs over a text's end is cut below
    sets = []
    for a, b, n in zip(ends, ends[1:], counts, strict=False):
        if n >= SHINGLE:
            sets.append(np.unique(_mix(rolled[a:b - SHINGLE + 1])))
        else:
            sets.append(_mix(np.sum(_mix(hashes[a:b] + np.arange(n, dtype=np.uint64)), keepdims=True)) if n else hashes[:0])
    return (np.concatenate(sets) if sets else hashes[:0],
            np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each set that isn't empty, a row each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    rows = np.full((len(starts), len(OFFSETS)), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), PART):
        part = short[a:a + PART]
        first = np.searchsorted(starts, a, side="right") - 1
        last = np.searchsorted(starts, a + len(part), side="left")
        cuts = np.maximum(starts[first:last] - a, 0)
        for i in range(len(OFFSETS)):
            least = np.minimum.reduceat(part * MULTIPLIERS[i] + OFFSETS[i], cuts)
            np.minimum(rows[first:last, i], least, out=rows[first:last, i])
    return rows


def sketches(values: np.ndarray) -> np.ndarray:
    """One bit of each MinHash value, 64 to a long."""
    return np.packbits((values * np.uint32(0x9E3779B1)) >> np.uint32(31) == 1, axis=1).view(np.int64)


def prefix_lengths() -> list[int]:
    """Values per tree that candidates share: shortened in turn until pairs at the threshold meet with the recall."""
    lengths, tree = [DEPTH] * TREES, 0
    while np.prod([1 - THRESHOLD ** length for length in lengths]) > 1 - RECALL and max(lengths) > 1:
        lengths[tree] -= 1
        tree = (tree + 1) % TREES
    return lengths


def trie_nodes(values: np.ndarray) -> np.ndarray:
    """The trie node of each row of MinHash values in each tree, as the hash of its prefix."""
    nodes = np.zeros((len(values), TREES), np.uint64)
    for tree, length in enumerate(prefix_lengths()):
        for i in range(tree * DEPTH, tree * DEPTH + length):
            nodes[:, tree] = _mix(nodes[:, tree] * np.uint64(3) + values[:, i] + np.uint64(1))
    return nodes


def signed(docs: DataFrame) -> DataFrame:
    """Per row: number of shingles, two sums that name the set, a trie node per tree and a bit sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(_word_hashes)
        for block in text_blocks(batches):
            shingles, bounds = shingle_sets(block, memo)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            values = np.zeros((len(block), TREES * DEPTH), np.uint32)
            values[filled] = signatures(shingles, bounds)
            names = np.zeros((len(block), 2), np.uint64)
            if len(filled):
                names[filled, 0] = np.add.reduceat(shingles, bounds[filled])
                names[filled, 1] = np.add.reduceat(_mix(shingles), bounds[filled])
            nodes = pa.FixedSizeListArray.from_arrays(pa.array(trie_nodes(values).view(np.int64).ravel()), TREES)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(sizes), *map(pa.array, names.view(np.int64).T), nodes.cast(pa.list_(pa.int64())),
                 *map(pa.array, sketches(values).T)], ["doc_id", "size", "name_a", "name_b", "nodes", "bits_a", "bits_b"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, size long, name_a long, name_b long, nodes array<long>, bits_a long, bits_b long")


def whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that hold all rows of each place, and the row where each place starts."""
    held = None
    for batch in batches:
        if batch.num_rows:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            starts = _starts(held)
            if starts[-1]:
                yield held.slice(0, starts[-1]), starts[:-1]
                held = held.slice(starts[-1])
    if held is not None:
        yield held, _starts(held)


def _starts(rows: pa.Table) -> np.ndarray:
    changes = np.any([np.diff(rows[name].to_numpy()) != 0 for name in PLACE], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def candidates(rows: pa.Table, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that meet at a place for the first time and may be similar, some at once."""
    doc, size, tree, low, high, own = (rows[name].to_numpy() for name in ("doc_id", "size", "tree", "low", "high", "own"))
    bits = np.stack([rows["bits_a"].to_numpy(), rows["bits_b"].to_numpy()], axis=1).view(np.uint64)
    nodes = rows["nodes"].combine_chunks().flatten().to_numpy().reshape(-1, TREES)
    ends = np.repeat(np.append(starts[1:], len(doc)), np.diff(np.append(starts, len(doc))))
    after = ends - np.arange(len(doc)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    a = 0
    while a < len(doc):
        b = max(a + 1, int(np.searchsorted(total, total[a] + PAIRS, side="right")) - 1)
        i = np.repeat(np.arange(a, b), after[a:b])
        j = i + 1 + np.arange(len(i)) - np.repeat(total[a:b] - total[a], after[a:b])
        keep = ((low[i] == high[i]) | (own[i] != own[j])) & (doc[i] != doc[j])
        keep &= np.minimum(size[i], size[j]) >= THRESHOLD * np.maximum(size[i], size[j])
        i, j = i[keep], j[keep]
        keep = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1) <= SKETCH_BITS
        i, j = i[keep], j[keep]
        keep = np.argmax(nodes[i] == nodes[j], axis=1) == tree[i]
        yield i[keep], j[keep]
        a = b


def with_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that have a candidate at their place."""
    for rows, starts in whole_places(batches):
        needed = np.zeros(len(rows), bool)
        for i, j in candidates(rows, starts):
            needed[i] = needed[j] = True
        yield from rows.filter(pa.array(needed)).to_batches()


def common_shingles(sets: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many shingles the sets ``i`` and ``j`` share, pair by pair."""
    owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, code, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], (np.cumsum(count > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    found = np.zeros(len(i), np.int64)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, CODES):
        a, b = np.searchsorted(code, [first, first + CODES])
        grid = np.zeros((len(sets), -(-(int(code[b - 1]) - first + 1) // 64) * 64), bool)
        grid[owner[a:b], code[a:b] - first] = True
        words = np.packbits(grid, axis=1).view(np.uint64)
        for p in range(0, len(i), PAIRS):
            found[p:p + PAIRS] += np.bitwise_count(words[i[p:p + PAIRS]] & words[j[p:p + PAIRS]]).sum(axis=1, dtype=np.int64)
    return found


def connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that links lead to, for each of ``n`` rows."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
        if (least == before).all():
            return least


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole shingle sets; a row per linked class and place: its links and a class it is connected to."""
    for table, starts in whole_places(batches):
        for start, end in zip(starts, [*starts[1:], len(table)], strict=True):
            rows = table.slice(start, end - start)
            doc = rows["doc_id"].to_numpy()
            first = np.append(True, np.diff(doc) != 0)  # a repeated row counts once
            if not first.all():
                rows, doc = rows.filter(pa.array(first)), doc[first]
            i, j = map(np.concatenate, zip(*candidates(rows, np.array([0])), strict=True))
            size, copies = rows["size"].to_numpy(), rows["copies"].to_numpy()
            common = common_shingles(rows["shingles"].combine_chunks(), i, j)
            similar = common / (size[i] + size[j] - common) >= THRESHOLD
            i, j = i[similar], j[similar]
            links = np.zeros(len(doc), np.int64)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array(links[some]), pa.array(doc[connected(len(doc), i, j)][some])],
                                             ["doc_id", "links", "to"])


def _add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each text's whole shingle set in its place."""
    memo = Memo(_word_hashes)
    for block in text_blocks(batches):
        shingles, bounds = shingle_sets(block, memo)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
        rest = [name for name in block.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(block[name] for name in rest), lists], [*rest, "shingles"])


def class_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """For classes (doc_id, copies, size, nodes, bits_a, bits_b): ``links`` to documents of other classes
    found at a place, and a class ``to`` which they connect to."""
    members = classes.select("*", F.posexplode("nodes").alias("tree", "node"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    shared = members.groupBy("tree", "node").agg(F.count("*").alias("met"), blocks.alias("blocks")).where("met > 1")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = (members.join(shared.drop("met"), ["tree", "node"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*classes.columns, "tree", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own"))
    met = placed.repartition(*PLACE).sortWithinPartitions(*PLACE).mapInArrow(with_candidates, placed.schema)
    per_class = met.groupBy("doc_id").agg(*(F.first(name).alias(name) for name in classes.columns if name != "doc_id"),
                                          F.collect_list(F.struct(*PLACE, "own")).alias("places"))
    texts = id_and_text(docs).join(per_class, "doc_id")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    sets = texts.mapInArrow(_add_shingles, f"{schema}, shingles array<bigint>").select("*", F.inline("places")).drop("places")
    return (sets.repartition(*PLACE).sortWithinPartitions(*PLACE, "doc_id")
            .mapInArrow(verified, "doc_id long, links long, to long"))


def near_groups(docs: DataFrame) -> DataFrame:
    """Per row: ``class_id`` (the group's smallest id), ``group_size`` and ``n_links``.

    A group holds the documents that links of similarity THRESHOLD or more connect.  ``n_links``
    counts the other documents that are so similar to this one, those with the same shingle set
    included.  Texts without words, null or empty, are similar to nothing.  ``doc_id`` must tell
    the texts apart; a repeated row counts as a copy.
    """
    known = signed(docs).checkpoint()
    name = ["size", "name_a", "name_b"]
    kinds = (known.where("size > 0").groupBy(*name, "nodes", "bits_a", "bits_b")
             .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).checkpoint())
    links = class_links(docs, kinds.drop("name_a", "name_b")).checkpoint()
    linked = links.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("linked"))
    groups = (connected_components(links.select(F.col("doc_id").alias("src"), F.col("to").alias("dst")))
              .select(F.col("node").alias("first"), F.col("component").alias("group")))
    placed = (kinds.select(*name, "copies", F.col("doc_id").alias("first")).join(groups, "first", "left")
              .join(linked, "first", "left").withColumn("group", F.coalesce("group", "first")))
    sizes = placed.groupBy("group").agg(F.sum("copies").alias("group_size"))
    placed = placed.join(sizes, "group")
    return (known.select("doc_id", *name).join(placed, name, "left")
            .select("doc_id", F.coalesce("group", "doc_id").alias("class_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
