"""Balanced shards that keep linked documents together.

Label propagation under quotas. Linked documents are dealt first, link after
link, so that only links at the border of two shards are cut; unlinked ones
fill every shard evenly. In every round, documents that share a link then
propose to move to the shard where most of their neighbours are. A shard takes
in as many as it has unlinked documents to give in exchange, so sizes never
change: they stay at most one row apart, as they were dealt at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from freedocks.llm.stored import stored

#: Pieces that rows are counted in before they are numbered, so that no task ranks them all.
PIECES = 1024


def numbered(rows: DataFrame, name: str, order: str, group: str | None = None, pieces: int = PIECES) -> DataFrame:
    """``rows`` with ``name``: a number from 0 without gaps, within each value of ``group`` if given."""
    keys = [group, "_piece"] if group else ["_piece"]
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(F.lit(name), order), F.lit(pieces)))
    before = W.partitionBy(*keys[:-1]).orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(W.partitionBy(*keys).orderBy(order)) - 1
    return rows.withColumn("_rank", rank).join(starts, keys).withColumn(name, F.col("_rank") + F.col("_start")).drop("_rank", "_start", "_piece")


def link_starts(sizes: DataFrame) -> DataFrame:
    """``_link`` and ``_first``: where each link's documents begin if links (``_link``, ``_n``) follow one another."""
    sizes = sizes.withColumn("_piece", F.pmod(F.xxhash64("_link"), F.lit(PIECES)))
    before = W.orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.groupBy("_piece").agg(F.sum("_n").alias("_n")).select("_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = W.partitionBy("_piece").orderBy("_link").rowsBetween(W.unboundedPreceding, -1)
    firsts = sizes.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return firsts.join(starts, "_piece").select("_link", (F.col("_start") + F.col("_inside")).alias("_first"))


def dealt(places: DataFrame, linked: int, shards: int) -> DataFrame:
    """``places`` with ``shard``: the ``linked`` rows with a ``_first`` in runs, the others in turn, sizes one row apart at most."""
    each, more = divmod(linked, shards)
    at = F.col("_at") + F.col("_first")
    run = F.when(at < more * (each + 1), F.floor(at / (each + 1))).otherwise(F.floor((at - more) / max(1, each)))
    runs = numbered(places.where("_first is not null"), "_at", "_row", "_link", PIECES // 16).withColumn("shard", run.cast("int"))
    turns = numbered(places.where("_first is null"), "_at", "_row").withColumn("shard", F.pmod(F.col("_at") + more, F.lit(shards)).cast("int"))
    return runs.unionByName(turns).drop("_at")


def proposals(linked: DataFrame, capacity: int) -> DataFrame:
    """``_row``, ``_from`` and ``shard``: the moves that would bring each link's documents together.

    A link settles in the shards that hold most of it already, in as many as it
    needs at ``capacity`` documents each; its documents elsewhere want to go there.
    """
    held = linked.groupBy("_link", "shard").agg(F.count("*").alias("n"))
    most = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "shard"))).getField("shard")
    homes = held.groupBy("_link").agg(most.alias("_homes"), F.ceil(F.sum("n") / capacity).cast("int").alias("_need"))
    homes = homes.select("_link", F.slice("_homes", F.lit(1), F.col("_need")).alias("_homes"))
    away = linked.join(homes, "_link").where(~F.array_contains("_homes", F.col("shard")))
    home = F.element_at("_homes", (F.pmod(F.xxhash64("_row"), F.size("_homes")) + 1).cast("int"))
    return away.select("_row", F.col("shard").alias("_from"), home.alias("_to")).withColumnRenamed("_to", "shard")


def balanced_shards(docs: DataFrame, link: str, shards: int, rounds: int = 5) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Documents with equal values of the column ``link`` are linked; a null links
    with nothing. Shard sizes differ by one row at most, repeated rows included.
    A link too large for one shard spreads over as few as it fits in. Where
    unlinked documents are too few to make room, one link at most stays cut at
    the border of two shards. An existing column ``shard`` or ``slot`` is replaced.
    """
    docs = docs.drop(*{"shard", "slot"} - {link})
    sizes = docs.groupBy(F.col(link).alias("_link")).agg(F.count("*").alias("_n")).where("_link is not null and _n > 1")
    starts = stored(link_starts(sizes).join(sizes, "_link"), "links")
    linked = starts.agg(F.sum("_n")).first()[0] or 0
    rows = docs.withColumn("_hash", F.xxhash64(*docs.columns))
    rows = stored(numbered(rows, "_row", "_hash").drop("_hash"), "numbered-documents")
    total = rows.count()
    places = rows.select("_row", F.col(link).alias("_link")).join(starts.drop("_n"), "_link", "left")
    places = dealt(stored(places, "places"), linked, shards)
    places = stored(places.select("_row", "_link", F.col("_first").isNotNull().alias("_linked"), "shard"), "shards")
    for _ in range(rounds):
        moves = numbered(proposals(places.where("_linked"), max(1, total // shards)), "_turn", "_row", "shard", PIECES // 16)
        spare = numbered(places.where("not _linked").select(F.col("_row").alias("_spare"), "shard"), "_turn", "_spare", "shard", PIECES // 16)
        swaps = moves.join(spare, ["shard", "_turn"])
        swaps = stored(swaps.select(F.explode(F.array(F.struct("_row", F.col("shard").alias("_new")), F.struct(F.col("_spare").alias("_row"), F.col("_from").alias("_new")))).alias("s")).select("s.*"), "swaps")
        if swaps.isEmpty():
            break
        places = stored(places.join(swaps, "_row", "left").withColumn("shard", F.coalesce("_new", "shard")).drop("_new"), "shards")
    return numbered(rows.join(places.select("_row", "shard"), "_row"), "slot", "_row", "shard", PIECES // 16).drop("_row")
