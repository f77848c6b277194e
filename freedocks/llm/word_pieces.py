"""Token ids of white-space-separated pieces, each distinct piece encoded once per worker.

A vocabulary with word-end marks drops white space and never joins characters
across it, so a text's ids are its pieces' ids in order. Looking a piece up in a
table is far cheaper than running the tokenizer over running text again.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

#: Words of letters that no normal form changes and that lower-case one by one, with any marks but apostrophes after them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?%&$#*()+=/\"-]*)")

#: Bytes of the longest piece whose ids are kept.
LONGEST_KEPT = 64


class PieceIds(dict):
    """Ids (little-endian unsigned 32-bit, as bytes) by piece (UTF-8 bytes without ASCII white space).

    A missing piece is encoded with the tokenizer and kept if it is short. The table
    is emptied when it holds ``limit`` pieces, which bounds its memory and changes no result.
    """

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.limit = limit
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        sample = ["One two,", "three'S\n", "4é."]
        if self.encode("  ".join(sample)) != b"".join(map(self.encode, sample)) or self.encode("a b") == self.encode("ab"):
            raise ValueError("the tokenizer keeps white space or joins words across it")
        # Where plain words reach the model as lower-case bytes, normalising and splitting them can be skipped.
        self.plain = all(self.encode(w) == self.word_ids(w) for w in ("the", "Zyxwvuts", "QUICK", "Élan", "çÿÞß"))

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word.lower().translate(self.byte_letters))]).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        text = piece.decode()
        plain = self.plain and PLAIN_WORD.fullmatch(text)
        if not plain:
            ids = self.encode(text)
        elif plain[2]:
            ids = self[plain[1].lower().encode()] + (self[plain[2].encode()] if len(plain[2]) < len(text) else b"")
        else:
            ids = self.word_ids(text)
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


_tables: dict[str, PieceIds] = {}


def piece_ids(tokenizer_file: str) -> PieceIds:
    """This worker's table for a tokenizer file, kept between tasks."""
    if tokenizer_file not in _tables:
        _tables[tokenizer_file] = PieceIds(tokenizer_file)
    return _tables[tokenizer_file]
