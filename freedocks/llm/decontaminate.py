"""Benchmark text inside training documents, by a suffix automaton of the test items.

The automaton holds every word sequence of the items. A document's words are
streamed through it, which gives the longest item passage ending at each word;
where that reaches the window length, the window's words are hit. Items shorter
than a window count as one window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.llm.text_map import map_texts

#: Words in a window, and item words in one automaton; more items make more automata, all of which each worker holds.
WINDOW, AUTOMATON_WORDS = 10, 1_000_000
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; none for null."""
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that hold each full window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for name, words in items if words]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(words) for _, words in sequences)])
        #: Items by the state and length of their windows.
        self.windows: dict[tuple[int, int], set[str]] = {}
        for name, words in sequences:
            size = min(window, len(words))
            state = length = 0
            for end, word in enumerate(words, 1):
                state, length = self.step(state, length, word)
                if end >= size:
                    self.windows.setdefault((self._holding(state, size), size), set()).add(name)
        self.sizes = sorted({size for _, size in self.windows})

    def _extend(self, last: int, word: int) -> int:
        """Adds ``word`` after the sequence that ends in state ``last``; gives the new end state."""
        following = self.next[last].get(word)
        if following is not None:
            return following if self.length[following] == self.length[last] + 1 else self._split(last, word, following)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            following = self.next[last][word]
            self.link[new] = following if self.length[following] == self.length[last] + 1 else self._split(last, word, following)
        return new

    def _split(self, last: int, word: int, following: int) -> int:
        shorter = self._state(dict(self.next[following]), self.length[last] + 1, self.link[following])
        self.link[following] = shorter
        while last >= 0 and self.next[last].get(word) == following:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The state and length of the longest item passage that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def _holding(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a passage ending in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans covered by windows, and the items whose windows occur."""
        numbers = np.array([self.numbers.get(w, -1) for w in words], np.int64)
        known = np.concatenate([[False], numbers >= 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < self.shortest:
                continue
            state = length = 0
            for at, word in enumerate(numbers[start:end].tolist(), start + 1):
                state, length = self.step(state, length, word)
                for size in self.sizes:
                    if size > length:
                        break
                    if names := self.windows.get((self._holding(state, size), size)):
                        found |= names
                        first = at - size
                        while spans and spans[-1][1] >= first:
                            first = min(first, spans.pop()[0])
                        spans.append((first, at))
        return spans, found


def automata(items: DataFrame, id_column: str, text_column: str, window: int, most_words: int) -> Iterator[ItemAutomaton]:
    """Automata of ``most_words`` item words each, plus one item's at most; the items pass through the driver one slice at a time."""
    held: list[tuple[str, list[bytes]]] = []
    size = 0
    for name, text in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        words = words_of(text)
        if held and size + len(words) > most_words:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        held.append((name or "", words))
        size += len(words)
    if held:
        yield ItemAutomaton(held, window)


def without_spans(text: str | None, spans: Iterable[tuple[int, int]]) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if text is None or not spans:
        return text
    data = text.encode()
    plain = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], plain, [False]]).astype(np.int8)))
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, data[at:]]).decode()


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    done: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if done and done[-1][1] >= start:
            start, end = done[-1][0], max(end, done.pop()[1])
        done.append((start, end))
    return done


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", most_words: int = AUTOMATON_WORDS, cut: bool = False
) -> DataFrame:
    """``docs`` with ``n_words``, ``benchmark_spans`` (merged word spans, end exclusive) and ``benchmark_items`` (sorted distinct ids as text).

    With ``cut``, the words of the spans and what stands between them are gone from
    the text; the spans still tell where they were. Null and empty texts have no
    words and no spans. Items without words match nothing, a repeated item counts
    once, and one without an id is listed as an empty string. Columns with the
    names of the added ones are replaced.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(a) for a in automata(items, item_id, item_text, window, most_words)]

    def prepare():
        def values(texts):
            for text in texts:
                words, spans, names = words_of(text), [], set()
                for automaton in shared:
                    more, found = automaton.value.matches(words)
                    spans += more
                    names |= found
                spans = merged(spans)
                row = len(words), [{"start": a, "end": b} for a, b in spans], sorted(names)
                yield (*row, without_spans(text, spans)) if cut else row

        return values

    added = "n_words long, benchmark_spans array<struct<start: int, end: int>>, benchmark_items array<string>"
    return map_texts(docs, text_column, added + f", `{text_column}` string" * cut, prepare)
