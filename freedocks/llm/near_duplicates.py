"""Near-duplicate documents by a chosen-path join of their shingle sets.

Every document follows a few random paths: at each node of a tree, the node
itself chooses which of the document's minwise hashes decide the branch, so
similar documents keep meeting. Documents are first compared with one other of
each node. Nodes that then still hold different components branch again where
that saves comparisons, into enough children that similar documents still meet
at any depth, and are compared exhaustively otherwise.
Independent trees bring the chance of missing a pair at the threshold below one
in a million. What the hashes suggest is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freedocks.llm.components import components
from freedocks.llm.stored import stored
from freedocks.llm.text_map import map_texts

#: Words in a shingle, and the percentage of shingles that linked documents share at least.
SHINGLE, PERCENT = 5, 75
#: Minwise hashes of a document, independent trees, and documents that are compared with all others of their node at once.
HASHES, TREES, LEAF = 128, 12, 1024
#: Share of equal hashes from which a pair's samples are compared, over 5 standard deviations below the threshold.
LIKELY = 0.53
#: Shingles that a document's sample holds at most about; smaller sets are sampled whole.
SAMPLE = 512

_random = np.random.default_rng(11)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTORS = _random.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(1, 2**32, HASHES, dtype=np.uint32)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all 64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a text of fewer words has one, a null or blank text none."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    letters = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        data, starts = data[starts[0] :], starts - starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    inside = place < np.repeat(lengths, np.diff(np.append(starts, len(data))))
    values = np.where(inside, _BYTES[data] * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
    words = mixed(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i : i + len(total)] * _PLACES[i]
    return np.unique(mixed(total))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of HASHES permutations over a set that isn't empty."""
    low, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 8192):
        least = np.minimum(least, (low[start : start + 8192, None] * _FACTORS + _SHIFTS).min(0))
    return least


def branches(nodes: np.ndarray, values: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and child nodes: each node chooses ``least`` (one or two) of its documents' minwise hashes, and one time in three another."""
    chosen = mixed(nodes + _STEP)
    another = np.flatnonzero(chosen >> np.uint64(40) & np.uint64(0xFFFF) < np.uint64(0x5555))
    choices = [chosen, chosen >> np.uint64(20), chosen >> np.uint64(30)]
    rows = np.concatenate([np.arange(len(nodes))] * least + [another])
    column = np.concatenate([*choices[:least], choices[least][another]]) % np.uint64(HASHES)
    value = values[rows, column.astype(np.int64)].astype(np.uint64)
    return rows, mixed(mixed(nodes[rows] ^ column * _STEP) + value)


def sample(hashes: np.ndarray) -> np.ndarray:
    """16 bits of each shingle hash, of all in a small set and of every second, fourth, ... by hash in a large one."""
    mask = np.uint64(2 ** int(np.ceil(np.log2(max(1, len(hashes) / SAMPLE)))) - 1)
    return hashes[(hashes >> np.uint64(16)) & mask == 0].astype(np.uint16)


_ROOTS = mixed(np.arange(1, TREES + 1, dtype=np.uint64))


def describe(text: str | None) -> tuple:
    """Size of the text's shingle set, a 128-bit key of it, its minwise hashes in a byte each, a sample of it, and its first nodes."""
    found = shingles(text)
    if not len(found):
        return 0, None, None, None, []
    least = minwise(found)
    _, nodes = branches(_ROOTS, np.broadcast_to(least, (TREES, HASHES)))
    key = np.array([found.sum(), np.bitwise_xor.reduce(mixed(found))]).tobytes()
    return len(found), key, (least >> np.uint32(24) ^ least & np.uint32(255)).astype(np.uint8).tobytes(), sample(found).tobytes(), np.unique(nodes).view(np.int64).tolist()


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _longs(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["a", "b", "agree"])


def _likely(signatures: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and equal minwise hashes of the likely pairs among rows laid side by side."""
    agree = (signatures == others).sum(1)
    likely = np.flatnonzero(agree >= LIKELY * HASHES)
    return likely, agree[likely]


def compare_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The likely ones of given pairs (a, b and their signatures)."""
    for batch in batches:
        rows, agree = _likely(_signatures(batch.column("signature_a")), _signatures(batch.column("signature_b")))
        yield _longs(batch.column("a").to_numpy()[rows], batch.column("b").to_numpy()[rows], agree)


def alike(one: bytes, size: int, others: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Whether each of the other sets may be as similar to the one as PERCENT asks, by their samples and sizes.

    The share of the more thinly sampled set that the other holds gives the size
    of the intersection: exactly for whole sets, else within 4.5 standard deviations.
    """
    mine = np.frombuffer(one, np.uint16)
    table = np.zeros(2**16, bool)
    table[mine] = True
    lengths = np.array([len(x) // 2 for x in others])
    held = np.concatenate([[0], np.cumsum(table[np.frombuffer(b"".join(others), np.uint16)])])
    ends = np.cumsum(lengths)
    shared = held[ends] - held[ends - lengths]
    thinner = lengths / sizes <= len(mine) / size
    drawn, whole = np.where(thinner, lengths, len(mine)), np.where(thinner, sizes, size)
    share = np.minimum(PERCENT / (100 + PERCENT) * (size + sizes) / whole, 1)
    return shared >= share * drawn - np.where(drawn < whole, 4.5 * np.sqrt(drawn * share * (1 - share)) + 1, 1e-6)


def compare_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of given pairs (a, b, their set sizes and samples) that may be similar enough."""
    for batch in batches:
        size_a, size_b = (batch.column(f"n_shingles_{c}").to_numpy() for c in "ab")
        sample_a, sample_b = (batch.column(f"sample_{c}").to_pylist() for c in "ab")
        edges = [0, *(np.flatnonzero(np.diff(batch.column("a").to_numpy())) + 1).tolist(), batch.num_rows]
        keep = [alike(sample_a[i], size_a[i], sample_b[i:j], size_b[i:j]) for i, j in zip(edges, edges[1:], strict=False) if i < j]
        yield batch.select(["a", "b", "agree"]).filter(pa.array(np.concatenate([np.empty(0, bool), *keep])))


def compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs within each group whose rows have different roots.

    Rows come sorted by group, those marked ``asking`` first; they are compared
    with the others of the group. Two rows that both ask somewhere meet twice and
    are compared once.
    """
    held = None
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "id", "root", "asking", "asks", "n_shingles", "sample")] + [_signatures(batch.column("signature"))]
        new = 0 if held is None else len(held[0])
        parts, ids, roots, asking, asks, sizes, samples, signatures = held = [np.concatenate(c) for c in zip(held, columns, strict=True)] if held else columns
        starts = np.searchsorted(parts, parts)
        answering = np.flatnonzero(~asking & (np.arange(len(parts)) >= new))
        rank = 0
        while len(answering):
            other = starts[answering] + rank
            going = asking[other]
            answering, other, rank = answering[going], other[going], rank + 1
            fit = (roots[other] != roots[answering]) & (~asks[answering] | (ids[other] < ids[answering]))
            met, other = answering[fit], other[fit]
            if not len(met):
                continue
            likely, agree = _likely(signatures[met], signatures[other])
            if not len(likely):
                continue
            met, other = met[likely], other[likely]
            groups = np.split(np.arange(len(met)), np.flatnonzero(np.diff(other)) + 1)
            keep = np.concatenate([alike(samples[other[g[0]]], sizes[other[g[0]]], samples[met[g]].tolist(), sizes[met[g]]) for g in groups])
            first, second = ids[other[keep]], ids[met[keep]]
            yield _longs(np.minimum(first, second), np.maximum(first, second), agree[keep])
        last = int(starts[-1]) if len(parts) else 0
        held = [c[last:][asking[last:]] for c in held]


def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each row of a large node branches to.

    At 4/3 children a node, pairs at the threshold would share one child on average and
    die out level by level; at 7/3 the chance to miss them stays below one in a million.
    """
    for batch in batches:
        rows, nodes = branches(batch.column("node").to_numpy().view(np.uint64), _signatures(batch.column("signature")), 2)
        columns = [batch.column(c).take(pa.array(rows)) for c in ("id", "root", "node")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(nodes.view(np.int64))], names=["id", "root", "parent", "node"])


PAIRS = "a long, b long, agree long"


def sets_of(ids: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of the given ids, stored on their own so that later joins don't move all sets."""
    return stored(sets.join(stored(ids.distinct(), "set-ids"), "id", "left_semi"), "some-sets")


def centre_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the smallest id in each node and each other id there; the members are shuffled once."""
    least = F.min("id").over(Window.partitionBy("node"))
    return members.select(least.alias("a"), F.col("id").alias("b")).where("a != b").distinct()


def star_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The likely pairs of each document and the one with the smallest id in each of its nodes."""
    pairs = centre_pairs(members)
    left, right = (sets.select(F.col("id").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    likely = pairs.join(left, "a").join(right, "b").select("a", "b", "signature_a", "signature_b").mapInArrow(compare_stars, PAIRS)
    likely = stored(likely, "likely-pairs")
    met = sets_of(likely.select(F.explode(F.array("a", "b")).alias("id")), sets.select("id", "n_shingles", "sample"))
    left, right = (met.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_shingles_{c}"), F.col("sample").alias(f"sample_{c}")) for c in "ab")
    return likely.join(right, "b").join(left, "a").mapInArrow(compare_samples, PAIRS)


def compared(members: DataFrame, sizes: DataFrame, sets: DataFrame) -> DataFrame:
    """The likely pairs of different roots among all members of the nodes in ``sizes``.

    In each node, the documents outside its most frequent root ask all others. Blocks
    of asking documents meet pieces of the node, each in a task's reach, however large it is.
    """
    met = members.join(sizes, "node").withColumn("asks", F.col("root") != F.col("main"))
    blocks, pieces = (F.ceil(n / size).cast("int") for n, size in ((F.col("all") - F.col("most"), LEAF), (F.col("all"), 4 * LEAF)))
    block, piece = F.pmod(F.xxhash64("id", F.lit(1)), blocks), F.pmod(F.xxhash64("id"), pieces)

    def numbers(n):
        return F.sequence(F.lit(0).cast("long"), n - F.lit(1).cast("long"))

    asking = F.when(F.col("asks"), F.transform(numbers(pieces), lambda p: F.struct(F.lit(True).alias("asking"), F.xxhash64("node", block, p).alias("part"))))
    answering = F.transform(numbers(blocks), lambda b: F.struct(F.lit(False).alias("asking"), F.xxhash64("node", b, piece).alias("part")))
    parts = met.select("id", "root", "asks", F.inline(F.concat(F.coalesce(asking, F.array().cast("array<struct<asking: boolean, part: bigint>>")), answering)))
    # Stored, their size is known: while they are few, they go to the sets instead of the sets being shuffled.
    rows = stored(parts, "parts").join(sets, "id")
    return rows.repartition("part").sortWithinPartitions("part", F.desc("asking"), "id").mapInArrow(compare_nodes, PAIRS).select("a", "b").distinct()


def node_sizes(members: DataFrame, *keys: str) -> DataFrame:
    """The documents of each node with more than one root, in all and of its most frequent root ``main``, and the comparisons that they take."""
    counts = members.groupBy("node", "root", *keys).agg(F.count("*").alias("n"))
    sizes = counts.groupBy("node", *keys).agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("root", "n").alias("main"))
    return sizes.where("all > most").withColumn("cost", F.col("all").cast("double") * (F.col("all") - F.col("most")))


def crossing_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The likely pairs of different roots that meet in a node of ``members`` (id, root, node).

    A node branches if more than LEAF documents stand outside its most frequent root
    and its children take fewer comparisons than it does itself; any other node is
    compared exhaustively. So this never takes more comparisons than the first nodes would.
    """
    found = None
    sizes = stored(node_sizes(members), "nodes")
    while True:
        large = sizes.where(F.col("all") - F.col("most") > LEAF)
        ready, children = sizes, None
        if not large.isEmpty():
            rows = stored(members.join(large.select("node"), "node"), "large-members").join(sets, "id").select("id", "root", "node", "signature")
            children = stored(rows.mapInArrow(go_on, "id long, root long, parent long, node long").distinct(), "branches")
            smaller = stored(node_sizes(children, "parent"), "nodes")
            costs = smaller.groupBy(F.col("parent").alias("node")).agg(F.sum("cost").alias("_cost"))
            branched = stored(large.join(costs, "node", "left").where("coalesce(_cost, 0) < cost").select("node"), "branched-nodes")
            ready = sizes.join(branched, "node", "left_anti")
        pairs = stored(compared(members, ready.drop("cost"), sets), "candidate-pairs")
        found = pairs if found is None else found.unionAll(pairs)
        if children is None or branched.isEmpty():
            return found.distinct()
        members = stored(children.join(branched.withColumnRenamed("node", "parent"), "parent", "left_semi").select("id", "root", "node").distinct(), "members")
        sets = sets_of(members.select("id"), sets)
        sizes = stored(node_sizes(members), "nodes")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are as similar as PERCENT asks."""
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    # Not stored: both joins below use the texts as this shuffle by id leaves them.
    texts = texts.join(involved, "id").dropDuplicates(["id"])
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            keep = []
            for a, b, i in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), range(batch.num_rows), strict=True):
                if a not in known:
                    known[a] = shingles(batch.column("text_a")[i].as_py())
                left, right = known[a], shingles(batch.column("text_b")[i].as_py())
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to, itself included.

    Null, empty and blank texts have no shingles and link with nothing. Equal
    shingle sets always link; rows that share an id count as one text in links
    to others. A row without an id keeps a null component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = map_texts(docs, "text", "n_shingles long, key binary, signature binary, sample binary, nodes array<long>", lambda: lambda texts: map(describe, texts)).drop("text")
    described = stored(described.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    same = described.where("n_shingles > 0 and id is not null").groupBy("key").agg(F.min("id").alias("same_id"), F.min_by("row", "id").alias("row"))
    same = stored(same, "equal-sets")
    # One row stands for each id and for each set; its wide columns are moved once, here.
    chosen = stored(same.groupBy("same_id").agg(F.min("row").alias("row")).select("row"), "chosen-rows")
    sets = stored(described.join(chosen, "row", "left_semi").select("id", "n_shingles", "signature", "sample", "nodes"), "distinct-sets")
    sets, nodes = sets.drop("nodes"), sets.select("id", "nodes")

    # Most links are found with one document of each node; after that only pairs that would join components matter.
    links = stored(confirmed(stored(star_pairs(nodes.select("id", F.explode("nodes").alias("node")), sets).select("a", "b"), "candidate-pairs"), docs), "links")
    roots = components(links)
    rooted = nodes.join(roots.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left")
    members = stored(rooted.select("id", F.coalesce("root", "id").alias("root"), F.explode("nodes").alias("node")), "members")
    rest = stored(crossing_pairs(members, sets).select("a", "b"), "candidate-pairs")
    if not rest.isEmpty():
        roots = components(links.unionAll(confirmed(rest, docs)))

    found = described.join(same.drop("row"), "key", "left").join(roots.select(F.col("a").alias("same_id"), F.col("b").alias("root")), "same_id", "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("root", "same_id", "id").alias("component_id"))
