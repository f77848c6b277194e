"""Conversations rendered for training, with a loss mask aligned to the tokens.

A whole conversation is rendered once and encoded once with offsets. The parts
that count for the loss, the assistant's words, are spans of the rendered text;
a binary search over the sorted spans tells which tokens fall into them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

#: Control strings: the start of a conversation, the end of an answer, the marks around what others say, and one after the name of a role that isn't the user.
START, END, OPEN, CLOSE, NAMED = "<s>", "</s>", "[INST]", "[/INST]", "[ROLE]"
CONTROL = (START, END, OPEN, CLOSE, NAMED)
_TURN = re.compile(rf"{re.escape(OPEN)}(?:((?:(?!{re.escape(CLOSE)}).)*?){re.escape(NAMED)})?(.*?){re.escape(CLOSE)}|(.*?){re.escape(END)}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Template:
    """The control strings, with those of a tokenizer's own that texts could also hold."""

    def __init__(self, others: Iterable[str] = ()):
        self.to_escape = re.compile("|".join(map(re.escape, (*CONTROL, *others, "\\"))))

    def escape(self, text: str) -> str:
        """The text with a backslash inside every control string and before every backslash."""
        return self.to_escape.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The rendered (role, words) turns, and the spans of the answers in it that aren't empty."""
        text, spans = [START], []
        at = len(START)
        for role, said in turns:
            said = self.escape(said)
            if role == "assistant":
                spans += [(at, at + len(said))] if said else []
                turn = said + END
            else:
                turn = OPEN + ("" if role == "user" else self.escape(role) + NAMED) + said + CLOSE
            text.append(turn)
            at += len(turn)
        return "".join(text), spans


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """The (role, words) turns that a text was rendered from."""
    turns = []
    for turn in _TURN.finditer(rendered, len(START)):
        role, said, answer = turn.groups()
        turns.append(("assistant", unescape(answer)) if answer is not None else ("user" if role is None else unescape(role), unescape(said)))
    return turns


def masked_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The mask of tokens (rows of start and end) that overlap a span, and the text they cover within each span.

    Tokens and spans are sorted, and spans lie apart from each other.
    """
    if not spans or not len(offsets):
        return np.zeros(len(offsets), np.int32), []
    starts, ends = np.array(spans).T
    at = np.searchsorted(starts, offsets[:, 1] - 1, "right") - 1
    inside = (at >= 0) & (offsets[:, 0] < ends[at]) & (offsets[:, 1] > offsets[:, 0])
    covering, owners = offsets[inside], at[inside]
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    last = np.append(first[1:], len(owners))[: len(first)] - 1
    owners = owners[first]
    covered = zip(np.maximum(covering[first, 0], starts[owners]).tolist(), np.minimum(covering[last, 1], ends[owners]).tolist(), strict=True)
    return inside.astype(np.int32), list(covered)


def loss_text(rendered: str, spans: Iterable[tuple[int, int]]) -> str:
    """What the tokens under the mask say, with nothing between the answers."""
    return "".join(unescape(rendered[start:end]) for start, end in spans)


class ChatEncoder:
    """A tokenizer whose control strings are tokens of their own, so no token straddles a turn's edge."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.template = Template(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.tokenizer.add_special_tokens([AddedToken(c, special=True, normalized=False) for c in CONTROL])
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)

    def encode(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray, list[tuple[int, int]]]:
        """The rendered text, its token ids, their mask, and the spans of the text under it."""
        rendered, answers = self.template.render(turns)
        encoding = self.tokenizer.encode(rendered, add_special_tokens=False)
        offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int32, 2 * len(encoding)).reshape(-1, 2)
        return rendered, np.array(encoding.ids, np.int32), *masked_spans(offsets, answers)


FORMATTED = "rendered string, ids array<int>, loss_mask array<int>, loss_spans array<struct<start: int, end: int>>"
#: Characters of rendered text that leave a task at once; a longer conversation leaves it alone.
PART_CHARS = 2_000_000


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)], dtype=np.int32), pa.array(np.concatenate(values)))


def _formatted(ids: list, made: list[tuple]) -> pa.RecordBatch:
    """A batch of conversations with what ``encode`` gave for each."""
    rendered, tokens, masks, spans = zip(*made, strict=True)
    edges = np.array([edge for covered in spans for edge in covered], np.int32).reshape(-1, 2)
    pairs = pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["start", "end"])
    places = pa.ListArray.from_arrays(np.cumsum([0, *map(len, spans)], dtype=np.int32), pairs)
    columns = [pa.concat_arrays(ids), pa.array(rendered), _lists(tokens), _lists(masks), places]
    return pa.RecordBatch.from_arrays(columns, names=["id", "rendered", "ids", "loss_mask", "loss_spans"])


def format_conversations(turns: DataFrame, tokenizer_file: str, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, the rendered text, token ids, loss mask, and the masked spans of the text.

    Turns stand in the order of their number, nulls first, and ties in the order
    of role and text; a repeated row is a turn of its own. A null text is empty,
    a null role has an empty name. A conversation without answers has no loss.
    The tokenizer must be a byte-level one, whose tokens cover the whole text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatEncoder(tokenizer_file)
        for batch in batches:
            ids, made, size = [], [], 0
            for row in range(batch.num_rows):
                said = batch.column("turns")[row].as_py()
                made.append(encoder.encode((r["role"] or "", r["text"] or "") for r in said))
                ids.append(batch.column("id").slice(row, 1))
                size += len(made[-1][0])
                if size >= PART_CHARS:
                    yield _formatted(ids, made)
                    ids, made, size = [], [], 0
            if made:
                yield _formatted(ids, made)

    row = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return whole.mapInArrow(run, f"id {whole.schema['id'].dataType.simpleString()}, {FORMATTED}").withColumnRenamed("id", id_column)
