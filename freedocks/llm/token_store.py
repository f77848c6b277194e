"""Token ids in raw files, with a minimal perfect hash index from document keys to their places.

Shards hold nothing but ids, in ascending key order, so a training loader can
map them into memory. The index is split by key hash. In each part a minimal
perfect hash gives every key a slot of its own, where a fingerprint of the key,
the shard, the offset and the length are stored: a lookup reads one slot,
however many documents there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from freedocks.llm.text_map import parts
from freedocks.llm.word_pieces import piece_ids

#: Keys in a part of the index; a level of the hash has SPREAD bits a key.
PART_KEYS, SPREAD = 8192, 2


def key_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys, different for every seed."""
    values = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (key_hash(keys, -1) >> np.uint64(32)).astype(np.uint32)


class PerfectHash(NamedTuple):
    """Slots 0 to n - 1 for n different keys: each level marks the bits that one remaining key alone hashes to."""

    levels: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = key_hash(keys, len(levels)) % np.uint64(SPREAD * len(keys))
            alone = np.bincount(at.astype(np.int64), minlength=SPREAD * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """A slot for each key; for a key that was never put in, any slot or -1."""
        slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for seed, level in enumerate(self.levels):
            at = (key_hash(keys[left], seed) % np.uint64(len(level))).astype(np.int64)
            found = level[at]
            slots[left[found]] = before + np.cumsum(level)[at[found]] - 1
            before += int(level.sum())
            left = left[~found]
        return slots

    def packed(self) -> tuple[list[int], bytes]:
        return [len(level) for level in self.levels], b"".join(np.packbits(level).tobytes() for level in self.levels)

    @classmethod
    def unpacked(cls, sizes: list[int], bits: bytes) -> PerfectHash:
        levels, at = [], 0
        for size in sizes:
            width = -(-size // 8)
            levels.append(np.unpackbits(np.frombuffer(bits[at : at + width], np.uint8), count=size).astype(bool))
            at += width
        return cls(levels)


PLACES = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")])


def _index_part(table: pa.Table) -> pa.Table:
    table = table.sort_by([("shard", "ascending"), ("offset", "ascending")])
    keys, first = np.unique(table.column("key").to_numpy(), return_index=True)
    hashed = PerfectHash.of(keys)
    places = np.empty(len(keys), PLACES)
    slots = hashed.slots(keys)
    places["fingerprint"][slots] = fingerprints(keys)
    for name in ("shard", "offset", "length"):
        places[name][slots] = table.column(name).to_numpy()[first]
    sizes, bits = hashed.packed()
    columns = [table.column("part")[:1], pa.array([sizes], pa.list_(pa.int64())), pa.array([bits], pa.binary()), pa.array([places.tobytes()], pa.binary())]
    return pa.table(columns, names=["part", "sizes", "bits", "places"])


def _look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
    wanted = keys.column("key").to_numpy() if keys.num_rows else np.empty(0, np.int64)
    places = np.empty(0, PLACES)
    if index.num_rows and len(wanted):
        table = np.frombuffer(index.column("places")[0].as_py(), PLACES)
        slots = PerfectHash.unpacked(index.column("sizes")[0].as_py(), index.column("bits")[0].as_py()).slots(wanted)
        places = table[slots]
        held = (slots >= 0) & (places["fingerprint"] == fingerprints(wanted))
        wanted, places = wanted[held], places[held]
    else:
        wanted = wanted[:0]
    return pa.table([pa.array(wanted), *(pa.array(places[name].astype(np.int64)) for name in ("shard", "offset", "length"))], names=["key", "shard", "offset", "length"])


def _part(parts_count: int):
    return F.pmod(F.xxhash64("key"), F.lit(parts_count)).cast("int").alias("part")


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes the documents into a new token store at ``path``, a URI or path that all executors reach.

    Each document's ids are followed by ``end_id``. Null texts are empty; rows
    without a key are left out. Rows that repeat a key are all written, and the
    index leads to the first. A task writes a file of its own and only the files
    named in the store's tables count, so a task that runs again does no harm.
    """
    spark = docs.sparkSession
    width = 2 if end_id < 2**16 and _vocabulary_size(tokenizer_file) <= 2**16 else 4
    folder = f"{path}/ids"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = piece_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        name, out, at = f"{uuid.uuid4().hex}.bin", None, 0
        for batch in (part for batch in batches for part in parts(batch, "text")):
            if out is None:
                system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}")
            ids = [pieces.text_ids(text) + end for text in batch.column("text").to_pylist()]
            lengths = np.array([len(i) // 4 for i in ids])
            out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
            offsets = at + np.cumsum(lengths) - lengths
            at += int(lengths.sum())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([name] * len(ids)), pa.array(offsets), pa.array(lengths)], names=["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = rows.repartitionByRange(shards, "key").sortWithinPartitions("key", "text").mapInArrow(write, "key long, file string, offset long, length long")
    written.write.parquet(f"{path}/documents")
    written = spark.read.parquet(f"{path}/documents")

    sizes = written.groupBy("file").agg(F.min("key").alias("first_key"), F.sum("length").alias("n_ids"), F.count("*").alias("n_documents"))
    order = W.orderBy("first_key", "file")
    before = F.coalesce(F.sum("n_ids").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    shards_table = sizes.select("file", (F.row_number().over(order) - 1).alias("shard"), before.alias("start"), "n_ids", "n_documents", F.lit(width).alias("width"))
    shards_table.coalesce(1).write.parquet(f"{path}/shards")
    shards_table = spark.read.parquet(f"{path}/shards")

    count = 1 + written.count() // PART_KEYS
    places = written.join(shards_table.select("file", "shard"), "file").select("key", F.col("shard").cast("long"), "offset", "length", _part(count))
    index = places.groupBy("part").applyInArrow(_index_part, "part int, sizes array<long>, bits binary, places binary")
    index.withColumn("parts", F.lit(count)).write.parquet(f"{path}/index")


def _vocabulary_size(tokenizer_file: str) -> int:
    return piece_ids(tokenizer_file).tokenizer.get_vocab_size()


def read_token_store(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` for the keys that the store holds.

    ``keys`` has the column ``key``; its nulls and unknown keys give no row. Ids
    are little-endian unsigned 32-bit integers. Places come from the index, and
    each shard's documents are read in the order in which they lie.
    """
    index, shards = spark.read.parquet(f"{path}/index"), spark.read.parquet(f"{path}/shards")
    count = (index.select("parts").first() or [1])[0]
    wanted = keys.where("key is not null").select(F.col("key").cast("long").alias("key")).select("key", _part(count))
    places = wanted.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(_look_up, "key long, shard long, offset long, length long")
    places = places.join(shards.select(F.col("shard").cast("long").alias("shard"), "file", "start", "width"), "shard")
    folder = f"{path}/ids"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        name = source = None
        for batch in batches:
            ids: list[bytes] = []
            sent = held = 0
            for i, (file, offset, length, width) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "width")), strict=True), 1):
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                source.seek(offset * width)
                ids.append(np.frombuffer(source.read(length * width), f"<u{width}").astype("<u4").tobytes())
                held += len(ids[-1])
                if held > 8_000_000 or i == batch.num_rows:
                    part = batch.slice(sent, len(ids))
                    start = pc.add(part.column("start"), part.column("offset"))
                    yield pa.RecordBatch.from_arrays([part.column("key"), start, part.column("length"), pa.array(ids, pa.binary())], names=["key", "start", "n_tokens", "ids"])
                    ids, sent, held = [], i, 0

    placed = places.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return placed.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
