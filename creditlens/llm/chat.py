"""Chat formatting at token level, with a loss mask over the assistant's texts.

A turn becomes ``<|im_start|>role newline text<|im_end|> newline``.  Role and text are
encoded apart from the control marks, whose reserved ids are spliced in
afterwards, so no text can produce a control id.  Control strings that occur inside a role
or text are escaped as well, so the template can also be read as plain text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies that this module encodes with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"
#: Characters encoded at once; the tokenizer fails on much longer runs of white space.
STRETCH = 1 << 15
_CONTROL = re.compile(r"<\|(\\*)(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end)\|>")


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more into those that have some."""
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<|\1\2|>", text)


@cache
def _encoding(ranks: bytes):
    """The tokenizer of a rank file with the two control marks after its last id."""
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    first = max(known.values()) + 2  # the id after the last rank is the end-of-text mark
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=known, special_tokens={START: first, END: first + 1})


def _encoded(encoding, text: str) -> list[int]:
    """Token ids of a text of any length, stretch by stretch."""
    return [i for at in range(0, len(text), STRETCH) for i in encoding.encode_ordinary(text[at : at + STRETCH])]


def assemble(encoding, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all turns, the loss mask over them, and where each turn begins."""
    begin, close = encoding.encode_single_token(START), encoding.encode_single_token(END)
    newline = encoding.encode_ordinary("\n")
    segments = []
    for role, text in zip(roles, texts):
        segments += [[begin], _encoded(encoding, escape(role) + "\n"), _encoded(encoding, escape(text)), [close, *newline]]
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)))])
    ids = np.fromiter((i for s in segments for i in s), np.int32, bounds[-1])
    learnt = np.flatnonzero(np.array([r == "assistant" for r in roles], bool)) * 4 + 2
    change = np.zeros(len(ids) + 1, np.int32)
    np.add.at(change, bounds[learnt], 1)
    np.add.at(change, bounds[learnt + 1], -1)
    return ids, np.cumsum(change[:-1]) > 0, bounds[::4]


def format_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """One row per turn: ``conv_id, turn``, its token ids and its loss mask (true: learnt from).

    A conversation's sequence is its turns' ids end to end, by ``turn``.  ``ranks`` is the
    content of a byte-level rank file.  Null roles and texts count as empty; repeated turns are kept.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                roles, texts = ([x or "" for x in part.column(c).to_pylist()] for c in ("role", "text"))
                ids, loss, bounds = assemble(encoding, roles, texts)
                offsets = pa.array(bounds, pa.int32())
                columns = [part.column("conv_id"), part.column("turn"),
                           pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(loss))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "ids", "loss"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(formatted, "conv_id long, turn long, ids array<int>, loss array<boolean>")


def read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Decode formatted turns and summarise each conversation.

    Returns ``conv_id, n_turns``; ``turns_sha256`` over role, newline, text, newline of every
    turn; ``loss_chars`` and ``loss_sha256`` of all text under the loss mask; and
    ``formatted_chars``, the length of the rendered template.  Turns stream through their task
    in order, so a conversation of any length needs no memory of its own.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        begin, close = encoding.encode_single_token(START), encoding.encode_single_token(END)
        now, state, done = None, None, []

        def ended() -> None:
            if state:
                done.append((now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            names = [f.split()[0] for f in fields.split(", ")]
            kinds = [pa.string() if f.endswith("string") else pa.int64() for f in fields.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            flat, loss = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "loss"))
            bounds = batch.column("ids").offsets.to_numpy() - batch.column("ids").offsets[0].as_py()
            for conversation, lo, hi in zip(batch.column("conv_id").to_pylist(), bounds[:-1], bounds[1:]):
                if now != (conversation,):
                    ended()
                    now, state = (conversation,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = flat[lo:hi]
                inside = ids[np.flatnonzero(ids == begin)[0] + 1 : np.flatnonzero(ids == close)[-1]]
                role, _, text = encoding.decode(inside.tolist()).partition("\n")
                learnt = unescape(encoding.decode(ids[loss[lo:hi]].tolist()))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(learnt)
                state[3].update(learnt.encode("utf-8", "surrogatepass"))
                state[4] += len(encoding.decode(ids.tolist()))
            if len(done) >= 5000:
                yield batch_of(done)
                done.clear()
        ended()
        if done:
            yield batch_of(done)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").select("conv_id", "ids", "loss")
    return ordered.mapInArrow(summarised, fields)
