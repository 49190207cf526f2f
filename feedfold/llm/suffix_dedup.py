"""Remove every passage that repeats anywhere in the corpus, found with suffix arrays.

A passage counts as repeated from one window on: ``WINDOW`` bytes, or a number of words.  To count
words, each is first replaced by a symbol of fixed length.

1. Every window of that length is filed under its least substring of half the length (in a random
   order), so equal windows are filed alike.  Neighbouring windows filed under one place form a run.
2. Runs filed under what stands nowhere else are dropped.  Runs that are equal as a whole are
   repeated as a whole; of these one stands for all.
3. The rest is gathered by what it is filed under.  A suffix array over its text brings equal
   windows together: suffixes smaller than their successor are sorted, the others induced by
   scanning the buckets of first bytes, and neighbours with a whole window in common repeat.
4. What very many runs are filed under is dealt out in blocks.  Windows are then also compared
   between the blocks, by fingerprint: first what a few neighbouring windows have in common, then
   the windows of those whose common part stands in several places.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedfold.llm.crowds import join_spread
from feedfold.llm.text import MEMO_WORDS, id_and_text, text_blocks

WINDOW = 400
SYMBOL = 6  # bytes that stand for a word
#: Letters of scripts written without spaces, each of which counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"[{UNSPACED}]|[^\\s{UNSPACED}]+")
PLACE = ["doc_id", "start"]  # where a run or window stands
SEGMENT = 1 << 17  # windows hashed at once
BLOCK_RUNS = 600  # runs filed alike that one block holds, about
NEIGHBOURS = 10  # windows whose common part is compared between blocks before they are
SORTED_BYTES = 400_000  # text that one suffix array covers, about
FACTOR = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(factor: int) -> np.ndarray:
    powers = np.full(2 * SEGMENT, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hashes of any stretch of a text, equal for equal stretches wherever they stand."""

    powers = inverses = None

    def __init__(self, data: np.ndarray):
        if Hashes.powers is None:
            Hashes.powers, Hashes.inverses = _powers(FACTOR), _powers(pow(FACTOR, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        raw = (raw ^ (raw >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return raw ^ (raw >> np.uint64(32))


def window_runs(data: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, where the filed substring begins, its hash and the content's, per run.

    ``owner`` tells the texts apart that ``data`` holds in a row; no window crosses them.
    """
    n, gram = len(data) - window + 1, window // 2
    hashes = Hashes(data)
    grams = np.arange(len(data) - gram + 1)
    keys = hashes(grams, grams + gram)
    wide = window - gram + 1
    padded = np.full(-(-len(keys) // wide) * wide, np.iinfo(np.uint64).max)
    padded[:len(keys)] = (keys & ~np.uint64((1 << 24) - 1)) | grams.astype(np.uint64)
    rows = padded.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(behind[:n], ahead[wide - 1:wide - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
    whole = owner[:n] == owner[window - 1:]
    fresh = np.append(True, (place[1:] != place[:-1]) | (owner[1:n] != owner[:n - 1]) | (whole[1:] != whole[:-1]))
    starts = np.flatnonzero(fresh)
    counts = np.diff(starts, append=n)
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    return starts, counts, place[starts] - starts, keys[place[starts]], hashes(starts, starts + counts + window - 1)


def filed_runs(docs: DataFrame, window: int) -> DataFrame:
    """All runs of the whole texts: where they stand, what they are filed under, and their content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block["text"].cast(pa.binary())
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            begins = np.cumsum(sizes) - sizes
            data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            parts = []
            for a in range(0, len(data) - window + 1, SEGMENT):
                part = slice(a, a + SEGMENT + window - 1)
                starts, *rest = window_runs(data[part], owner[part], window)
                parts.append((starts + a, *rest))
            if parts:
                starts, counts, grams, keys, contents = map(np.concatenate, zip(*parts, strict=True))
                of = owner[starts]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"].take(pa.array(of)), pa.array(starts - begins[of]), pa.array(counts.astype(np.int32)),
                     pa.array(grams.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(contents.view(np.int64))],
                    ["doc_id", "start", "windows", "gram", "key", "content"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, start long, windows int, gram int, key long, content long")


class Names:
    """Numbers for stretches of a text in the order of their bytes, so that long ones compare as one integer.

    A number stands for eight bytes at first.  As many as fit into an integer are then joined and
    numbered anew, until two keys reach ``depth`` bytes.  Behind its end the text goes on in zero bytes.
    """

    def __init__(self, data: np.ndarray, depth: int):
        eights = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
        self.size = 8  # bytes that a number stands for
        self.bits = len(eights).bit_length()
        self.joined = 63 // self.bits
        self._number(np.ascontiguousarray(eights).view(">u8").ravel().astype(np.uint64))
        while 2 * self.reach < depth:
            keys, size = self(np.arange(len(eights))), self.reach
            self._number(keys)
            self.size = size

    @property
    def reach(self) -> int:
        """Bytes that a key covers."""
        return self.size * self.joined

    def _number(self, keys: np.ndarray) -> None:
        self.numbers = np.unique(keys, return_inverse=True)[1].astype(np.uint64)

    def __call__(self, starts: np.ndarray) -> np.ndarray:
        """A key for the bytes from each start on."""
        keys = np.zeros(len(starts), np.uint64)
        for i in range(self.joined):
            keys = (keys << np.uint64(self.bits)) | self.numbers[np.minimum(starts + i * self.size, len(self.numbers) - 1)]
        return keys


def _sorted_directly(data: np.ndarray, chosen: np.ndarray, depth: int) -> np.ndarray:
    """The chosen suffixes in the order of (at least) their first ``depth`` bytes.

    Only suffixes that are equal so far are looked at again, and none is copied.
    """
    names = Names(data, depth)
    order = chosen[::-1].copy()  # a suffix that ends where another goes on in zero bytes comes first
    group = np.zeros(len(order), np.int64)
    tied = np.arange(len(order))
    for offset in range(0, depth, names.reach):
        suffixes = order[tied]
        keys = names(suffixes + offset)
        by_key = np.lexsort((keys, group[tied]))
        order[tied], keys = suffixes[by_key], keys[by_key]
        opens = np.append(True, (np.diff(group[tied]) != 0) | (keys[1:] != keys[:-1]))[:len(tied)]
        group[tied] = tied[np.maximum.accumulate(np.where(opens, np.arange(len(tied)), 0))]
        tied = tied[~opens | ~np.append(opens[1:], True)[:len(tied)]]
        if len(tied) == 0:
            break
    return order


def suffix_array(text: bytes, depth: int = WINDOW) -> np.ndarray:
    """All suffixes in the order of (at least) their first ``depth`` bytes.

    Only those smaller than their successor are sorted.  Each of the others stands behind its
    successor in one scan over the buckets of first bytes.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    turn = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(turn[::-1])[::-1]] > 0  # than the successor
    direct = _sorted_directly(data, np.flatnonzero(smaller), depth)
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for first in range(256):
        parts = waiting[first]
        wave = np.concatenate(parts) if parts else direct[:0]
        parts = [wave]
        while len(wave):  # one more byte of a run of equal bytes at a time
            wave = wave[wave > 0] - 1
            wave = wave[(data[wave] == first) & ~smaller[wave]]
            parts.append(wave)
        bucket = np.concatenate([*parts, direct[cuts[first]:cuts[first + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (data[before] > first)]
        letters = data[before]
        by_letter = np.argsort(letters, kind="stable")
        before, letters = before[by_letter], letters[by_letter]
        edges = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(before, edges) if len(before) else []:
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def equal_windows(text: bytes, valid: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts (where ``valid``) in suffix order, and whether each equals the one before it."""
    order = suffix_array(text, window)
    order = order[valid[order]]
    starts = order.tolist()
    windows = (text[i:i + window] for i in starts)
    same, last = [], None
    for content in windows:
        same.append(content == last)
        last = content
    return order, np.array(same, bool)


def _cut_runs(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Add the bytes of each run, ``piece``."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "gram", "key", "block", "blocks")).alias("runs"))
    schema = "doc_id long, start long, windows int, gram int, key long, block int, blocks int, piece binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [(doc_id, *r.values(), text[r["start"]:r["start"] + r["windows"] + window - 1])
                    for doc_id, text, cuts in zip(block["doc_id"].to_pylist(), block["text"].cast(pa.binary()).to_pylist(),
                                                  block["runs"].to_pylist(), strict=True) for r in cuts]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                [c.split()[0] for c in schema.split(", ")])

    return id_and_text(docs).join(wanted, "doc_id").mapInArrow(run, schema)


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


COMPARED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("core", pa.binary()),
                      ("prints", pa.list_(pa.struct([("start", pa.int64()), ("print", pa.binary())])))])


def _compare(rows: list[dict], window: int) -> pa.RecordBatch:
    """Repeated windows of runs gathered by key, and fingerprints of those to compare between blocks."""
    text = b"".join(r["piece"] for r in rows)
    sizes = np.array([len(r["piece"]) for r in rows])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), sizes)
    at = np.arange(len(text)) - begins[owner]
    valid = at < np.array([r["windows"] for r in rows])[owner]
    order, same = equal_windows(text, valid, window)
    repeats = same | np.append(same[1:], False)
    mark = np.zeros(len(text) + 1, bool)
    mark[order[repeats]] = True
    # Neighbouring repeated windows of one run are one row.
    opens = np.flatnonzero(mark[:-1] & ~np.append(False, mark[:-2] & (owner[1:] == owner[:-1])))
    closes = np.flatnonzero(mark[:-1] & ~np.append(mark[1:-1] & (owner[1:] == owner[:-1]), False)) + 1
    ids, first = (np.array([r[c] for r in rows]) for c in ("doc_id", "start"))
    found = {"doc_id": ids[owner[opens]], "start": first[owner[opens]] + at[opens], "windows": closes - opens,
             "core": [None] * len(opens), "prints": [None] * len(opens)}
    extra: list[list] = [[] for _ in COMPARED]
    shared = np.array([r["blocks"] > 1 for r in rows])[owner]
    single = np.sort(order[~same & shared[order]])  # one window of each kind
    # Windows that begin at about one distance before the filed substring have a common part.
    gram = (begins + np.array([r["gram"] for r in rows]))[owner[single]]
    step = (gram - single) // NEIGHBOURS
    cuts = np.flatnonzero(np.append(True, (np.diff(owner[single]) != 0) | (np.diff(step) != 0))[:len(single)])
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(single)], strict=False):
        core = int(gram[a] - step[a] * NEIGHBOURS)
        run, starts = owner[single[a]], single[a:b].tolist()
        row = (ids[run], first[run] + at[single[a]], b - a, _digest(text[core:core + window - NEIGHBOURS + 1]),
               [{"start": int(first[run] + at[i]), "print": _digest(text[i:i + window])} for i in starts])
        for values, value in zip(extra, row, strict=True):
            values.append(value)
    columns = [[*own, *more] for own, more in zip(found.values(), extra, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COMPARED, strict=True)], schema=COMPARED)


def _gathered(pieces: DataFrame, window: int) -> DataFrame:
    """Compare the runs of each key and block; several small ones share a suffix array.

    A run that a repeated row brings once more is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last, place = [], 0, None, None
        for batch in batches:
            for row in (r for i in range(0, len(batch), 1000) for r in batch.slice(i, 1000).to_pylist()):
                if size > SORTED_BYTES and (row["key"], row["block"]) != last:
                    yield _compare(rows, window)
                    rows, size = [], 0
                if (row["key"], row["doc_id"], row["start"]) == place:
                    continue
                place = row["key"], row["doc_id"], row["start"]
                rows.append(row)
                size += len(row["piece"])
                last = row["key"], row["block"]
        if rows:
            yield _compare(rows, window)

    return (pieces.repartition("key", "block").sortWithinPartitions("key", "block", "doc_id", "start")
            .mapInArrow(run, "doc_id long, start long, windows long, core binary, "
                             "prints array<struct<start:long,print:binary>>"))


def _several_places() -> Column:
    """Whether a group has more than one place; rows repeated under one ``doc_id`` share theirs."""
    place = F.xxhash64(*PLACE)
    return F.min(place) != F.max(place)


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value in ``column`` stands in another place too."""
    repeated = rows.groupBy(column).agg(_several_places().alias("several"), F.count("*").alias("met")).where("several")
    return join_spread(rows, repeated.drop("several").checkpoint(), [column], PLACE)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``start`` and ``windows``: neighbouring windows that also stand elsewhere."""
    runs = filed_runs(docs, window)
    filed = _repeated(runs, "key").checkpoint()
    content = ["key", "content", "windows"]
    kinds = filed.groupBy(*content).agg(_several_places().alias("several"), F.count("*").alias("met"),
                                        F.min(F.struct("doc_id", "start", "gram")).alias("one")).checkpoint()
    entire = (join_spread(filed, kinds.where("several").select(*content, "met"), content, PLACE)
              .select("doc_id", "start", F.col("windows").cast("long")))
    blocks = (kinds.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
              .withColumn("blocks", (1 + F.floor(F.col("met") / BLOCK_RUNS)).cast("int")))
    varied = (join_spread(kinds.drop("met"), blocks, ["key"], ["content", "windows"]).select("one.*", "windows", "key", "blocks")
              .withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.col("blocks")).cast("int")))
    compared = _gathered(_cut_runs(docs, varied, window), window).checkpoint()
    prints = _repeated(compared.where("core is not null"), "core").select("doc_id", F.inline("prints"))
    across = _repeated(prints, "print").select("doc_id", "start", F.lit(1).cast("long").alias("windows"))
    return entire.union(compared.where("core is null").select("doc_id", "start", "windows")).union(across)


def _merged(spans: list[dict], size: int, window: int = WINDOW) -> list[tuple[int, int]]:
    """The byte ranges that windows cover, joined where they touch."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], min(size, s["start"] + s["windows"] + window - 1)) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _spans(windows: DataFrame) -> DataFrame:
    """All repeated windows of each document in one array."""
    return windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes left) and ``removed`` (the byte ranges cut out).

    Every copy of a repeated passage goes, also within one document; overlapping ones count, and
    nothing is judged again after a cut.  A null text counts as empty.  Texts under WINDOW bytes
    stay whole.  Rows repeated under one ``doc_id`` are one document, no copies of each other.
    """
    spans = _spans(repeated_windows(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block["text"].cast(pa.binary()).to_pylist()
            removed = [_merged(s or [], len(t)) for t, s in zip(texts, block["spans"].to_pylist(), strict=True)]
            kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in cuts)], [*(s for s, _ in cuts), len(t)], strict=True))
                    for t, cuts in zip(texts, removed, strict=True)]
            ranges = pa.array([[{"first": a, "last": b} for a, b in cuts] for cuts in removed],
                              pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(kept, pa.binary()), ranges],
                ["doc_id", "n_bytes", "kept", "removed"])

    return id_and_text(docs).join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, kept binary, removed array<struct<first:long,last:long>>")


class _Symbols(dict):
    """The ASCII symbol of each word; punctuation around a word makes no difference."""

    def __missing__(self, word: str) -> str:
        if len(self) >= MEMO_WORDS:
            self.clear()
        plain = re.sub(r"^\W+|\W+$", "", word) or word
        digest = hashlib.blake2b(plain.encode(), digest_size=SYMBOL).digest()
        self[word] = bytes(b & 127 for b in digest).decode("ascii")
        return self[word]


def word_symbols(docs: DataFrame) -> DataFrame:
    """The documents with a symbol of ``SYMBOL`` bytes in place of each word, and nothing between."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols()
        for block in text_blocks(batches):
            texts = ["".join(map(symbols.__getitem__, WORD.findall(t))) for t in block["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, text string")


def remove_passages(docs: DataFrame, least_words: int) -> DataFrame:
    """All rows, their ``text`` without the passages of ``least_words`` words or more that repeat.

    Every copy goes, whole words at a time.  Words are compared without the white space and
    punctuation around them.  A null text becomes an empty one.
    """
    window = least_words * SYMBOL

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = []
        for text, found in zip(texts, spans, strict=True):
            text = text.as_py()
            if found.is_valid:
                begins = [m.start() for m in WORD.finditer(text)]
                ranges = [(-(-a // SYMBOL), b // SYMBOL) for a, b in _merged(found.as_py(), len(begins) * SYMBOL, window)]
                begins.append(len(text))
                text = "".join(text[begins[a] if a else 0:begins[b]] for a, b in zip(
                    [0, *(b for _, b in ranges)], [*(a for a, _ in ranges), len(begins) - 1], strict=True))
            left.append(text)
        return pa.array(left, pa.string())

    spans = _spans(repeated_windows(word_symbols(docs), window))
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(spans, "doc_id", "left")
    text = cut(F.coalesce("row.text", F.lit("")), F.col("spans"))
    return whole.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages take from every document, and the text that is left.

    A cut can split a character; what is left of it reads as U+FFFD in ``text``.
    """
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
