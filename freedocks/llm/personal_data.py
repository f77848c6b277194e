"""Personal data in texts, and the terms that would give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Removing those
alone can leave words that point at them: a term that the corpus shows almost
only next to one address reveals it. How much a term reveals is its pointwise
mutual information with the entity, as a share of the entity's own information
content; terms above a threshold become spans too, wherever they occur. Terms
that chance may well have put beside the entity say nothing about it, and where
several terms point to an entity alike, the nearest ones count for more.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from freedocks.llm.stored import stored
from freedocks.llm.text_map import map_texts

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "term")

#: Share of an entity's information that a term must carry, and the chance at most that unrelated ones share as many documents.
DISCLOSURE, CHANCE = 0.9, 0.01
#: Words that an entity's evidence is shared among at most: the next would get under a tenth of it in any corpus.
RANKS = 32
#: Power of two of the most bits in the filter that spares other words the exact join. A fuller filter spares fewer.
MOST_BITS = 27

SPANS = "array<struct<kind: string, start: int, end: int>>"


def _digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


#: For each kind: a character that every match holds (none: any digit), its pattern, and what a match must also satisfy.
CHECKS = {
    "email": ("@", EMAIL, lambda found: True),
    "ip": (".", IP, lambda found: all(int(part) <= 255 for part in found.split(".") if len(part.lstrip("0")) <= 3) and all(len(part.lstrip("0")) <= 3 for part in found.split("."))),
    "card": ("", CARD, lambda found: 13 <= len(_digits(found)) <= 19 and _luhn(_digits(found))),
    "phone": ("+", PHONE, lambda found: 9 <= len(_digits(found)) <= 15),
}
DIGIT = re.compile("[0-9]")


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern match that passes its check, in code points."""
    spans = []
    has_digit = DIGIT.search(text) is not None
    for kind, (mark, pattern, holds) in CHECKS.items():
        if mark in text and (has_digit or kind == "email"):
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


def other_words(text: str, spans: list[tuple[str, int, int]]) -> dict[str, int]:
    """The lower-cased words of the text that overlap no span, each with its distance to the nearest one in characters."""
    edges = [(0, -len(text)), *sorted((start, end) for _, start, end in spans), (2 * len(text), 0)]
    found: dict[str, int] = {}
    at = 0
    for word in WORD.finditer(text):
        while edges[at + 1][0] < word.end():
            at += 1
        distance = min(word.start() - edges[at][1], edges[at + 1][0] - word.end())
        if distance >= 0:
            term = word[0].lower()
            found[term] = min(distance, found.get(term, distance))
    return found


def term_filter(terms: DataFrame) -> bytes:
    """A bit for the checksum of each term, in about 16 times as many bits as there are terms."""
    size = 1 << min(MOST_BITS, max(12, 4 + terms.count().bit_length()))
    slots = terms.select((F.crc32(F.encode("term", "UTF-8")) % size).alias("slot")).distinct()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One number for every 63 slots, so that few rows reach the driver.
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(slot // 63), pa.array(1 << slot % 63)], names=["place", "bit"])

    words = slots.mapInArrow(packed, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 63 + 1, np.int64)
    bits[words.column("place").to_numpy()] = words.column("bits").to_numpy()
    return bits.tobytes()


class TermFilter:
    """Tells in a task whether a term may be one of those a broadcast filter was made from."""

    def __init__(self, shared: Broadcast):
        self.bits = array("q", shared.value)
        self.size = 1 << ((len(self.bits) - 1) * 63).bit_length()

    def __contains__(self, term: str) -> bool:
        place, bit = divmod(zlib.crc32(term.encode()) % self.size, 63)
        return self.bits[place] >> bit & 1 == 1


def document_frequencies(docs: DataFrame, terms: DataFrame, text_column: str) -> DataFrame:
    """``term`` and ``n_docs``, the documents that hold it, over all ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(term_filter(terms))

    def prepare():
        wanted = TermFilter(shared)

        def values(texts):
            counts: Counter[str] = Counter()
            for text in texts:
                counts.update({w for w in set(WORD.findall((text or "").lower())) if w in wanted})
            yield ([{"term": t, "n": n} for t, n in counts.items()],)
            yield from (([],) for _ in texts[1:])

        return values

    counted = map_texts(docs.select(text_column), text_column, "_terms array<struct<term: string, n: long>>", prepare)
    counted = counted.select(F.explode("_terms").alias("t")).groupBy("t.term").agg(F.sum("t.n").alias("n_docs"))
    return counted.join(terms.select("term").distinct(), "term")


def revealing_terms(found: DataFrame, docs: DataFrame, text_column: str) -> DataFrame:
    """The ``term`` column of words that disclose some entity of ``found`` (rows with ``entities`` and ``words``)."""
    said = found.where(F.size("entities") > 0).dropDuplicates(["_row"])
    # Entities of the same documents are disclosed by the same terms, so one stands for all.
    places = said.select("_row", F.explode("entities").alias("entity"))
    alike = places.groupBy("entity").agg(F.count("*").alias("n_entity"), F.sum(F.xxhash64("_row").cast("decimal(38,0)")).alias("_places"))
    alike = stored(alike.groupBy("n_entity", "_places").agg(F.min("entity").alias("entity")).drop("_places"), "entities")
    most = alike.agg(F.max("n_entity")).first()[0]
    if most is None:
        return said.select(F.lit("").alias("term")).limit(0)
    total = float(docs.count())
    words = stored(said.select("_row", F.inline("words")), "words")
    # A term in more documents than this carries too little about any entity.
    frequencies = document_frequencies(docs, words, text_column).where(F.col("n_docs") <= most * (total / most) ** (1 - DISCLOSURE) + 1)
    words = stored(words.join(stored(frequencies, "frequencies"), "term"), "rare-words")
    both = words.join(places.join(alike, "entity"), "_row").groupBy("entity", "n_entity", "term", "n_docs").agg(F.count("*").alias("n_both"), F.min("distance").alias("distance"))
    n = F.col("n_both")
    together = F.greatest("n_docs", n)
    information = F.log2(F.lit(total) / F.col("n_entity"))
    mutual = information - F.log2(together / n)
    # Bounds the tail of a Poisson distribution by its first term, with Stirling's formula for the factorial.
    chance = n * F.log(F.col("n_entity") * together / total / n) + n - F.log(2 * math.pi * n) / 2
    strong = both.withColumns({"information": information, "mutual": mutual}).where((information > 0) & (mutual >= DISCLOSURE * information) & (chance <= math.log(CHANCE)))
    # Of several such words each is the less likely to be the one that tells, the more stand nearer to the entity.
    rank = F.rank().over(W.partitionBy("entity").orderBy(F.desc("mutual"), "distance"))
    ranked = strong.withColumn("rank", rank).where(F.col("rank") <= RANKS)
    return ranked.where(F.col("mutual") - F.log2("rank") >= DISCLOSURE * F.col("information")).select("term").distinct()


def term_spans(docs: DataFrame, terms: DataFrame, text_column: str) -> DataFrame:
    """``_row`` and ``_terms``: the spans of the given terms in each document that holds any."""
    shared = docs.sparkSession.sparkContext.broadcast(term_filter(terms))

    def prepare():
        wanted = TermFilter(shared)

        def values(texts):
            for text in texts:
                words = ((w, w[0].lower()) for w in WORD.finditer(text or ""))
                yield ([{"term": t, "start": w.start(), "end": w.end()} for w, t in words if t in wanted],)

        return values

    places = map_texts(docs, text_column, "_places array<struct<term: string, start: int, end: int>>", prepare)
    places = places.select("_row", F.explode("_places").alias("p")).select("_row", "p.term", "p.start", "p.end").distinct()
    spans = places.join(terms, "term").select("_row", F.struct(F.lit("term").alias("kind"), "start", "end").alias("span"))
    return spans.groupBy("_row").agg(F.collect_list("span").alias("_terms"))


def _found(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``_row`` (a hash of id and text), ``_id`` and ``spans`` of every document."""
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).withColumn("_row", F.xxhash64("_id", "_text"))

    def prepare():
        def values(texts):
            for text in texts:
                spans = personal_spans(text or "")
                entities = sorted({text[a:b].lower() for _, a, b in spans})
                yield [{"kind": k, "start": a, "end": b} for k, a, b in spans], entities, [{"term": t, "distance": d} for t, d in other_words(text, spans).items()] if spans else []

        return values

    found = stored(map_texts(docs, "_text", f"spans {SPANS}, entities array<string>, words array<struct<term: string, distance: int>>", prepare).drop("_text"), "personal-data")
    terms = stored(revealing_terms(found, docs, "_text"), "revealing-terms")
    if terms.isEmpty():
        return found.select("_row", "_id", "spans")
    spans = F.concat("spans", F.coalesce(F.array_sort("_terms"), F.expr(f"cast(array() as {SPANS})")))
    return found.join(term_spans(docs, terms, "_text"), "_row", "left").select("_row", "_id", spans.alias("spans"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, by kind as in KINDS, then by start.

    Offsets count code points, ends are exclusive. Null and empty texts have no
    spans. Rows that repeat both id and text get equal spans. A term may
    stand anywhere in an entity's documents; one shared document is enough
    unless the table is so small (about 100 documents) that chance explains it.
    """
    return _found(docs, id_column, text_column).select(F.col("_id").alias(id_column), "spans")


def redact(text: str | None, spans: list) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stands for all."""
    if text is None or not spans:
        return text
    kept, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            kept += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` gives replaced by its kind in brackets."""
    found = _found(docs, id_column, text_column).where(F.size("spans") > 0).select("_row", F.col("spans").alias("_spans")).dropDuplicates(["_row"])
    hidden = F.udf(redact, "string", useArrow=True)
    rows = docs.withColumn("_row", F.xxhash64(id_column, text_column)).join(found, "_row", "left")
    return rows.withColumn(text_column, hidden(text_column, "_spans")).select(docs.columns)
