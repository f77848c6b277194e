"""BPE encoding and decoding that reuses chunks shared across documents.

A rolling hash over the last bytes cuts texts where their content says so, so a
passage that comes again is cut the same way whatever stands before it. Each
distinct chunk is encoded once per worker. A cut may fall inside a word: the
word parts on both sides of a join are put together and encoded anew, up to the
white space on either side, where the chunks' own ids agree with the whole
text's again.
"""

from __future__ import annotations

from array import array
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from freedocks.llm.text_map import map_texts
from freedocks.llm.word_pieces import piece_ids

#: Cuts fall on one position in CUT_EVERY, decided by the HASHED bytes before it.
CUT_EVERY, HASHED = 256, 16
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)


def cut_positions(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``data``, the last one included."""
    if len(data) <= HASHED:
        return [len(data)]
    value, width, factor = _BYTE_VALUES[np.frombuffer(data, np.uint8)], 1, 0x9E3779B1
    while width < HASHED:
        value = value[:-width] * np.uint32(factor) + value[width:]
        width, factor = 2 * width, factor * factor % 2**32
    cuts = np.flatnonzero(value >> np.uint32(16) & np.uint32(CUT_EVERY - 1) == 0) + HASHED
    return [*cuts[cuts < len(data)].tolist(), len(data)]


class ChunkCodec:
    """Encodes and decodes texts, keeping the ids of the chunks met (at most ``limit`` bytes of them)."""

    def __init__(self, tokenizer_file: str, limit: int = 24_000_000):
        self.pieces = piece_ids(tokenizer_file)
        self.limit, self.kept_bytes = limit, 0
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        tokenizer = self.pieces.tokenizer
        self.decode_ids = tokenizer.decode if tokenizer.decoder else None
        self.tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def chunk(self, data: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The open word at a chunk's start, the ids of its closed words, the open word at its end; None without white space."""
        if data in self.chunks:
            return self.chunks[data]
        words = data.split()
        open_start, open_end = not data[:1].isspace(), not data[-1:].isspace()
        if len(words) == 1 and open_start and open_end:
            found = None
        else:
            head = words.pop(0) if words and open_start else b""
            tail = words.pop() if words and open_end else b""
            found = head, b"".join(map(self.pieces.__getitem__, words)), tail
        self.kept_bytes += len(data)
        if self.kept_bytes > self.limit:
            self.chunks.clear()
            self.kept_bytes = len(data)
        self.chunks[data] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null counts as empty."""
        data = (text or "").encode()
        ids, open_word = [], b""
        for start, end in pairwise([0, *cut_positions(data)]):
            found = self.chunk(data[start:end]) if end > start else (b"", b"", b"")
            if found is None:
                open_word += data[start:end]
                continue
            head, inner, tail = found
            if joined := open_word + head:
                ids.append(self.pieces[joined])
            ids.append(inner)
            open_word = tail
        if open_word:
            ids.append(self.pieces[open_word])
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives back for the ids, special tokens included."""
        values = array("I", ids)
        if self.decode_ids:
            return self.decode_ids(values.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, values))


def encode_documents(docs: DataFrame, tokenizer_file: str, text_column: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (binary, little-endian unsigned 32-bit) and, if asked for, ``decoded``.

    Null and empty texts have no ids and decode to an empty text. Rows stay
    where they are: nothing is shuffled, and a repeated row is encoded again
    from the table. Columns named ``ids`` or ``decoded`` are replaced.
    """

    def prepare():
        codec = ChunkCodec(tokenizer_file)

        def values(texts):
            for text in texts:
                ids = codec.encode(text)
                yield (ids, codec.decode(ids)) if decode else (ids,)

        return values

    return map_texts(docs, text_column, "ids binary" + ", decoded string" * decode, prepare)
