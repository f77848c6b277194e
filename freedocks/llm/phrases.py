"""Phrases whose words belong together, counted from their longest windows alone.

Every word begins one window: itself and the words that follow it in its piece
of text, padded at the piece's end. Only these longest windows are counted.
Spark's ROLLUP then sums them over ever shorter prefixes, which gives the count
of every shorter phrase without going over the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from freedocks.llm.stored import stored

#: The byte that stands for the end of a piece; UTF-8 text never holds it.
END = 0xFF
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + bytes([END]) * 10)
#: Bytes of text taken apart at once, and windows that a task holds before it passes their counts on.
PART_BYTES, HELD = 4_000_000, 4_000_000


class Windows:
    """Windows of one language, as rows of word numbers; 0 pads them."""

    def __init__(self, length: int):
        self.length, self.numbers, self.rows = length, {bytes([END]): 0}, []

    def add(self, data: bytes) -> int:
        """Takes in the windows of ``data``, whole pieces in lower case, and returns their number."""
        words = data.replace(bytes([END]), bytes([32, END, 32])).split()
        numbers = self.numbers
        for word in words:
            if word not in numbers:
                numbers[word] = len(numbers)
        found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        window, ended = [found], found == 0
        for k in range(1, self.length):
            following = np.append(found[k:], np.zeros(min(k, len(found)), np.int64))
            ended = ended | (following == 0)
            window.append(np.where(ended, 0, following))
        self.rows.append(np.stack(window)[:, found > 0])
        return self.rows[-1].shape[1]

    def counted(self) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
        """The words in order, the distinct windows in order as numbers of words, and how often each occurs."""
        words = sorted(self.numbers, key=lambda w: b"" if w[0] == END else w)
        ranks = np.empty(len(words), np.int64)
        ranks[[self.numbers[w] for w in words]] = np.arange(len(words))
        columns = ranks[np.concatenate(self.rows, 1)]
        # Windows become single numbers, one word after another.
        seen, merged = [], columns[0]
        for column in columns[1:]:
            values, merged = np.unique(merged, return_inverse=True)
            seen.append(values)
            merged = merged << 32 | column
        values, counts = np.unique(merged, return_counts=True)
        found = []
        for before in reversed(seen):
            found.append(values & 0xFFFFFFFF)
            values = before[values >> 32]
        names = pa.array([None, *(w.decode() for w in words[1:])], pa.string())
        return names, [values, *reversed(found)], counts


def longest_windows(texts: DataFrame, length: int) -> DataFrame:
    """``lang``, ``start``, ``w3`` to ``w<length>`` and ``n``: the windows of ``texts`` (lang, text), counted within each task.

    ``start`` holds the first two words with a space between them, or the only one.
    """
    names = ["lang", "start", *(f"w{k}" for k in range(3, length + 1)), "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Windows] = {}
        waiting: dict[str, bytearray] = {}
        size = 0

        def take(lang: str) -> int:
            """Takes the waiting text apart, in parts that end with a piece."""
            data, start, taken = bytes(waiting.pop(lang)), 0, 0
            while start < len(data):
                end = data.find(END, min(start + PART_BYTES, len(data) - 1)) + 1
                taken += held.setdefault(lang, Windows(length)).add(data[start:end])
                start = end
            return taken

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang in sorted(held):
                words, columns, counts = held[lang].counted()
                for start in range(0, len(counts), 50_000):
                    part = slice(start, start + 50_000)
                    found = [words.take(pa.array(c[part])) for c in columns]
                    found = [pc.binary_join_element_wise(*found[:2], " ", null_handling="skip"), *found[2:]]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found[0]), pa.string()), *found, pa.array(counts[part])], names=names)
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                waiting.setdefault(lang, bytearray()).extend((text.as_py() or "").encode().translate(_LETTERS) + bytes([END]))
                if len(waiting[lang]) >= PART_BYTES:
                    size += take(lang)
                    if size >= HELD:
                        yield from passed_on()
                        size = 0
        for lang in list(waiting):
            take(lang)
        yield from passed_on()

    return texts.mapInArrow(run, ", ".join(f"{name} {'long' if name == 'n' else 'string'}" for name in names))


def phrase_counts(texts: DataFrame, length: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` (an array of words) and ``n``, for all phrases of up to ``length`` words found ``least`` times.

    The phrase without words counts all words of the language.
    """
    words = [f"w{k}" for k in range(1, length + 1)]
    parts = ["start", *words[2:]]
    # Windows with the same first words meet in one task, so it knows how often these words occur together.
    windows = longest_windows(texts, length).repartition("lang", "start").groupBy("lang", *parts).agg(F.sum("n").alias("n"))
    for k in range(length, 1, -1):
        # A prefix too rare to matter is padded: that keeps the sums of all shorter ones and leaves few rows to roll up.
        often = F.col("n") if k == length else F.sum("n").over(W.partitionBy("lang", *parts[: k - 1]))
        windows = windows.withColumn("_often", often >= least)
        padded = {w: F.when(F.col("_often"), F.col(w)) for w in words[max(k - 1, 2) :]}
        if k == 2:
            padded["start"] = F.when(F.col("_often"), F.col("start")).otherwise(F.substring_index("start", " ", 1))
        windows = windows.withColumns(padded).drop("_often")
    second = F.when(F.contains("start", F.lit(" ")), F.substring_index("start", " ", -1))
    windows = windows.select("lang", F.substring_index("start", " ", 1).alias("w1"), second.alias("w2"), *words[2:], "n")
    rolled = windows.where("lang is not null").rollup("lang", *words).agg(F.sum("n").alias("n"), F.grouping_id().alias("_level"))
    # Bit k of the level is set where the k-th column from the end is summed over; a padded window is no phrase of that length.
    size = F.lit(length) - F.bit_count("_level")
    phrase = F.array_compact(F.array(*words))
    return rolled.where("lang is not null").select("lang", phrase.alias("phrase"), "n", size.alias("_size")).where(F.size("phrase") == F.col("_size")).where((F.col("n") >= least) | (F.col("_size") == 0)).drop("_size")


def collocations(docs: DataFrame, length: int = 3, least: int = 10, top: int = 2000, held_percent: int = 50, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of the two parts it falls into at its weakest cut, the language's number
    of words ``n``, and ``score``: the whole part of 1,000,000 a² / (l r). Phrases
    have 2 to ``length`` words, occur ``least`` times, and never cross a line's end
    or one of ``.,;:!?``. A phrase is left out if a longer one holds it and makes up
    ``held_percent`` of its occurrences. Null texts are empty; a null language is
    ``und``; repeated rows count each time; other columns play no part.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = stored(phrase_counts(texts, length, least), "phrase-counts")
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")

    cuts = F.transform(F.sequence(F.lit(1), F.size("phrase") - 1), lambda k: F.struct(k.alias("k"), F.slice("phrase", F.lit(1), k).alias("left"), F.slice("phrase", k + 1, F.size("phrase")).alias("right")))
    cut = phrases.select("lang", "phrase", "a", F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    cut = cut.withColumn("_over", whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("_under", whole["l"] * whole["r"])
    weakest = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("w")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "w.l", "w.r", "w.score")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda at: F.slice("phrase", at, size))))
    holders = phrases.where(F.size("phrase") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_holder"))
    free = scored.join(holders, ["lang", "phrase"], "left").where(F.coalesce(F.lit(100) * F.col("_holder") < F.lit(held_percent) * F.col("a"), F.lit(True)))

    words = counts.where(F.size("phrase") == 0).select("lang", "n")
    named = free.withColumn("phrase", F.array_join("phrase", " "))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return named.withColumn("rank", rank).where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
