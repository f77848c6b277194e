"""Exact removal of byte passages that an earlier document already holds.

Passages that two documents share are found in three steps. Each window of
WINDOW bytes is represented by the smallest hash of the short grams in it, so
equal windows have equal anchors, and only anchors met in two documents matter.
The bytes around those anchors are gathered by anchor; where all copies read the
same, the smallest document keeps them. Where they differ, a suffix array over
the different readings tells which windows agree. Documents are handled in
blocks that exchange packed arrays, not a row for every anchor.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.llm.near_duplicates import mixed
from freedocks.llm.suffix_order import suffix_order

#: Length of a removable passage and of the grams in it.
WINDOW, GRAM = 50, 20
#: Text bytes in a block of documents, and blocks that share an anchor before its windows are spread over all buckets.
BLOCK_BYTES, CROWDED = 12_000_000, 1_000
#: Bytes of text whose anchors are found at once, and bytes of readings in one suffix array (those of an anchor stay together); short ones fit the processor's caches.
PART_BYTES, ARRAY_BYTES = 2_000_000, 4_000
#: Bytes by which the places tried for a shared window lie apart; it divides WINDOW - GRAM.
STEP = 5

_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_ALL = np.uint32(0xFFFFFFFF)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    powers = [_BYTES[data]]
    factors = [_FACTOR]
    while 2 ** len(powers) <= length:
        last, width = powers[-1], 2 ** (len(powers) - 1)
        powers.append(last[:-width] * np.uint64(factors[-1]) + last[width:])
        factors.append(factors[-1] ** 2 % 2**64)
    total, at = None, 0
    for level in reversed(range(len(powers))):
        if length & 1 << level:
            count = len(data) - length + 1
            piece = powers[level][at : at + count]
            total = piece.copy() if total is None else total * np.uint64(factors[level]) + piece
            at += 1 << level
    return mixed(total)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    count, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:count], values[width - reach : width - reach + count])


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last window, and place of each anchor in texts laid end to end; windows are named by their start."""
    none = (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    if len(data) < WINDOW:
        return none
    hashes = gram_hashes(data, GRAM)
    packed = hashes & ~np.uint64(2**28 - 1) | np.arange(len(hashes), dtype=np.uint64)
    owner = (sliding_least(packed, WINDOW - GRAM + 1) & np.uint64(2**28 - 1)).astype(np.int64)
    whole = np.ones(len(owner), bool)
    for end in ends[:-1].tolist():
        whole[max(0, end - WINDOW + 1) : end] = False
    windows = np.flatnonzero(whole)
    if not len(windows):
        return none
    owner = owner[windows]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (windows[1:] != windows[:-1] + 1)]))
    return hashes[owner[new]], windows[new], windows[np.append(new[1:], len(windows)) - 1], owner[new]


class Block:
    """A block's documents in order of id and text, laid end to end, with all their anchors."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.rows = table.column("row").to_pylist()
        self.ids = table.column("id").to_numpy()
        texts = [text.encode() for text in table.column("text").to_pylist()]
        self.ends = np.cumsum([len(text) for text in texts])
        self.data = b"".join(texts)
        self.bytes = np.frombuffer(self.data, np.uint8)
        found, start = [], 0
        for i, end in enumerate(self.ends.tolist()):
            begin = int(self.ends[start - 1]) if start else 0
            if i + 1 == len(texts) or end - begin + len(texts[i + 1]) > PART_BYTES:
                keys, *places = anchors(self.bytes[begin:end], self.ends[start : i + 1] - begin)
                found.append((keys, *(place + begin for place in places)))
                start = i + 1
        self.keys, self.first, self.last, self.at = map(np.concatenate, zip(*found, strict=True))
        self.of = np.searchsorted(self.ends, self.first, "right")

    def restricted(self, shared: np.ndarray, crowded: np.ndarray) -> None:
        """Keeps the anchors with shared keys; those with crowded ones become windows of their own."""
        held = np.isin(self.keys, shared)
        split = held & np.isin(self.keys, crowded)
        keep = held & ~split
        counts = (self.last - self.first + 1)[split]
        starts = np.repeat(self.first[split], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        own = np.fromiter((int.from_bytes(hashlib.blake2b(self.data[a : a + WINDOW], digest_size=8).digest()) for a in starts.tolist()), np.uint64, len(starts))
        self.keys = np.concatenate([self.keys[keep], own])
        self.first, self.last, self.at = (np.concatenate([places[keep], starts]) for places in (self.first, self.last, self.at))
        self.of = np.searchsorted(self.ends, self.first, "right")

    def readings(self, buckets: int) -> tuple[np.ndarray, dict[int, list[int]]]:
        """For each anchor the first one with the same bytes around it, and those first ones by bucket, in a fixed order."""
        seen: dict[bytes, int] = {}
        same = np.empty(len(self.keys), np.int64)
        for i, (a, b) in enumerate(zip(self.first.tolist(), (self.last + WINDOW).tolist(), strict=True)):
            same[i] = seen.setdefault(self.data[a:b], i)
        by_bucket: dict[int, list[int]] = {}
        for i in seen.values():
            by_bucket.setdefault(int(self.keys[i] % np.uint64(buckets)), []).append(i)
        return same, by_bucket


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema) if rows else schema.empty_table()


KEYS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary())])
SHARED = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("crowded", pa.binary())])
READINGS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary()), ("lengths", pa.binary()), ("grams", pa.binary()), ("bytes", pa.binary())])
MASKS = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("masks", pa.binary()), ("shared", pa.binary()), ("crowded", pa.binary())])
KEPT = pa.schema([("row", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def own_keys(table: pa.Table, buckets: int) -> pa.Table:
    """A block's anchor keys by bucket, twice where two of its documents have them."""
    block = Block(table)
    ids = block.ids[block.of]
    order = np.lexsort((ids, block.keys))
    keys, ids = block.keys[order], ids[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    changed = np.flatnonzero(~first & np.concatenate([[False], ids[1:] != ids[:-1]])[: len(keys)])
    keys = np.concatenate([keys[first], np.unique(keys[changed])])
    bucket = keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    number = table.column("block")[0].as_py()
    return _table(KEYS, [(b, number, keys[order[edges[b] : edges[b + 1]]].tobytes()) for b in range(buckets) if edges[b] < edges[b + 1]])


def shared_keys(table: pa.Table) -> pa.Table:
    """For each block of a bucket, its keys that two documents have anywhere, and those that very many have."""
    keys, counts = np.unique(_numbers(table.column("keys"), np.uint64), return_counts=True)
    shared, crowded = keys[counts > 1], keys[counts > CROWDED]
    rows = []
    for block, own in zip(table.column("block").to_pylist(), table.column("keys").to_pylist(), strict=True):
        own = np.unique(np.frombuffer(own, np.uint64))
        if len(held := own[np.isin(own, shared, assume_unique=True)]):
            rows.append((block, held.tobytes(), held[np.isin(held, crowded)].tobytes()))
    return _table(SHARED, rows)


def own_readings(documents: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The different bytes around a block's shared anchors, each with the smallest document that has them."""
    if not documents.num_rows or not shared.num_rows:
        return READINGS.empty_table()
    block = Block(documents)
    block.restricted(_numbers(shared.column("keys"), np.uint64), _numbers(shared.column("crowded"), np.uint64))
    number = documents.column("block")[0].as_py()
    rows = []
    for bucket, chosen in block.readings(buckets)[1].items():
        at = np.array(chosen)
        spans = zip(block.first[at].tolist(), (block.last[at] + WINDOW).tolist(), strict=True)
        lengths = (block.last[at] - block.first[at] + WINDOW).astype(np.uint8)
        rows.append((bucket, number, block.keys[at].tobytes(), block.ids[block.of[at]].tobytes(), lengths.tobytes(), (block.at[at] - block.first[at]).astype(np.uint8).tobytes(), b"".join(block.data[a:b] for a, b in spans)))
    return _table(READINGS, rows)


def agreeing_windows(readings: list[bytes], ids: list[int]) -> list[int]:
    """For each reading a bit mask of its windows that a reading of a smaller document also has."""
    text: list[int] = []
    starts, owners, places = [], [], []
    for i, reading in enumerate(readings):
        for window in range(len(reading) - WINDOW + 1):
            starts.append(len(text) + window)
            owners.append(i)
            places.append(window)
        text += [byte + 1 for byte in reading]
        text.append(0)
    owner_at = np.full(len(text), -1)
    owner_at[starts] = np.arange(len(starts))
    order = owner_at[np.array(suffix_order(text))]
    order = order[order >= 0]
    symbols = np.array(text, np.int16)[np.array(starts)[order][:, None] + np.arange(WINDOW)]
    group = np.cumsum(np.concatenate([[False], (symbols[1:] != symbols[:-1]).any(1)]))
    holder = np.array(ids)[np.array(owners)[order]]
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, holder)
    masks = [0] * len(readings)
    for at in order[least[group] < holder].tolist():
        masks[owners[at]] |= 1 << places[at]
    return masks


def comparable(readings: dict[bytes, int]) -> dict[bytes, tuple[int, int]]:
    """For each reading (with the gram's place in it) that may share a window with another, the part in which it may.

    A shared window reaches over the gram by some bytes before it and the rest
    after it; other readings must have the same bytes there, to within STEP.
    """
    reach = WINDOW - GRAM
    sides = {}
    for reading, at in readings.items():
        after = len(reading) - at - GRAM
        fitting = (k for k in range(0, reach, STEP) if at >= k and after >= reach - STEP - k)
        sides[reading] = [(k, reading[at - k : at], reading[at + GRAM : at + WINDOW - STEP - k]) for k in fitting]
    seen = Counter(side for own in sides.values() for side in own)
    parts = {}
    for reading, own in sides.items():
        if agreed := [k for k, *side in own if seen[(k, *side)] > 1]:
            at = readings[reading]
            parts[reading] = max(0, at - agreed[-1] - STEP), at + WINDOW - agreed[0]
    return parts


def settled(table: pa.Table) -> pa.Table:
    """For each block of a bucket and each of its readings, a mask of the windows that smaller documents also have."""
    of_key: dict[int, dict[bytes, int]] = {}
    grams: dict[bytes, int] = {}
    entries = []
    for keys, ids, lengths, places, data in zip(*(table.column(c).to_pylist() for c in ("keys", "ids", "lengths", "grams", "bytes")), strict=True):
        own, at = [], 0
        for key, holder, length, gram in zip(np.frombuffer(keys, np.uint64).tolist(), np.frombuffer(ids, np.int64).tolist(), lengths, places, strict=True):
            reading = data[at : at + length]
            at += length
            holders = of_key.setdefault(key, {})
            holders[reading] = min(holder, holders.get(reading, holder))
            grams[reading] = gram
            own.append((key, reading, holder))
        entries.append(own)
    partly: dict[tuple[int, bytes], int] = {}
    batch: list[tuple[int, bytes, int, bytes]] = []
    size = 0
    contested = [(key, comparable({reading: grams[reading] for reading in holders})) for key, holders in of_key.items() if len(holders) > 1]
    for at, (key, readings) in enumerate(contested, 1):
        batch += [(key, reading, start, reading[start:end]) for reading, (start, end) in readings.items()]
        size += sum(end - start for start, end in readings.values())
        if batch and (size > ARRAY_BYTES or at == len(contested)):
            masks = agreeing_windows([part for *_, part in batch], [of_key[k][r] for k, r, *_ in batch])
            partly.update({(k, r): mask << start for (k, r, start, _), mask in zip(batch, masks, strict=True)})
            batch, size = [], 0
    rows = []
    for block, bucket, own in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), entries, strict=True):
        masks = [int(_ALL) if of_key[key][reading] < holder else partly.get((key, reading), 0) for key, reading, holder in own]
        rows.append((block, bucket, np.array(masks, np.uint32).tobytes(), None, None))
    return _table(MASKS, rows)


def kept_bytes(documents: pa.Table, found: pa.Table, buckets: int) -> pa.Table:
    """A block's documents without the bytes that its readings' masks cover."""
    if not documents.num_rows:
        return KEPT.empty_table()
    block = Block(documents)
    covers = np.zeros(len(block.data) + 1, np.int32)
    keys = found.filter(pc.is_valid(found.column("shared")))
    if keys.num_rows:
        block.restricted(_numbers(keys.column("shared"), np.uint64), _numbers(keys.column("crowded"), np.uint64))
        same, by_bucket = block.readings(buckets)
        masks = np.zeros(len(same), np.uint32)
        for bucket, packed in zip(found.column("bucket").to_pylist(), found.column("masks").to_pylist(), strict=True):
            if packed is not None:
                masks[by_bucket[bucket]] = np.frombuffer(packed, np.uint32)
        ids = block.ids[block.of]
        masks = np.where(ids > ids[same], _ALL, masks[same])
        for window in range(WINDOW - GRAM + 1):
            hit = (masks >> np.uint32(window) & np.uint32(1)).astype(bool) & (block.first + window <= block.last)
            starts = block.first[hit] + window
            np.add.at(covers, starts, 1)
            np.add.at(covers, starts + WINDOW, -1)
    removed = np.cumsum(covers[:-1]) > 0
    rows, start = [], 0
    for row, end in zip(block.rows, block.ends.tolist(), strict=True):
        gone = removed[start:end]
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = block.bytes[start:end][~gone].tobytes() if spans else block.data[start:end]
        rows.append((row, end - start, int(gone.sum()), spans, kept))
        start = end
    return _table(KEPT, rows)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes if some WINDOW bytes around it also stand in a document with a
    smaller id; all passages are judged on the texts as given. Null texts are
    empty. Documents that share an id take nothing from each other, and one
    without an id counts as larger than all others.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.col(id_column).cast("long")
    rows = docs.select(row.alias("row"), F.coalesce(row, F.lit(2**63 - 1)).alias("id"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    by_block = rows.groupBy("block")

    def schema(of: pa.Schema) -> str:
        names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
        return ", ".join(f"{field.name} {names[field.type]}" for field in of)

    keys = by_block.applyInArrow(lambda table: own_keys(table, blocks), schema(KEYS))
    shared = keys.groupBy("bucket").applyInArrow(shared_keys, schema(SHARED))
    readings = by_block.cogroup(shared.groupBy("block")).applyInArrow(lambda a, b: own_readings(a, b, blocks), schema(READINGS))
    masks = readings.groupBy("bucket").applyInArrow(settled, schema(MASKS))
    found = masks.unionByName(shared.withColumnRenamed("keys", "shared"), allowMissingColumns=True)
    kept = by_block.cogroup(found.groupBy("block")).applyInArrow(lambda a, b: kept_bytes(a, b, blocks), schema(KEPT))
    return kept.withColumnRenamed("row", id_column)
