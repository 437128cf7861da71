"""Chat transcripts as token sequences with a loss mask.

A turn is <|im_start|>role, a line break, the text, <|im_end|> and a line break.
The two control tokens are ids past the vocabulary: role and text are encoded by
themselves and the ids are put between them, so no text can produce one. Control
strings inside texts are escaped as well, so that the transcript also reads
back from plain text: each "<", any backslashes and "|" gets one more backslash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .tokens import encode, load

START, STOP = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _segments(role: str, text: str) -> list[tuple[str, bool]]:
    """Parts of a turn: a control string alone or text to encode, and whether to learn from it."""
    return [(START, False), (escape(role) + "\n", False), (escape(text), role == TRAINED_ROLE), (STOP, False), ("\n", False)]


def _turn(tokenizer, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    control = {START: tokenizer.n_vocab, STOP: tokenizer.n_vocab + 1}
    parts = [(np.array([control[part]], dtype=np.uint32) if part in control else encode(tokenizer, part), learned)
             for part, learned in _segments(role, text)]
    ends = np.cumsum([len(ids) for ids, _ in parts])
    change = np.zeros(ends[-1] + 1, dtype=np.int64)
    for (ids, learned), end in zip(parts, ends):
        change[end - len(ids)] += learned
        change[end] -= learned
    return np.concatenate([ids for ids, _ in parts]), np.cumsum(change[:-1]).astype(bool)


def formatted(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, turn, ids, loss_mask) for each row of conversations (conv_id, turn, role, text).

    The rows of a conversation, in order of turn, make up its transcript. A null role or
    text counts as empty; repeated rows stay. tokenizer is the path of a byte-level BPE file.
    """
    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            turns = [_turn(bpe, role or "", text or "") for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([ids.astype(np.int32) for ids, _ in turns], type=pa.list_(pa.int32())),
                 pa.array([mask for _, mask in turns], type=pa.list_(pa.bool_()))],
                names=["conv_id", "turn", "ids", "loss_mask"])

    columns = conversations.select("conv_id", "turn", "role", "text")
    turn = dict(columns.dtypes)["turn"]
    return columns.mapInArrow(encode_turns, f"conv_id bigint, turn {turn}, ids array<int>, loss_mask array<boolean>")


def _text(tokenizer, ids: np.ndarray) -> str:
    """Plain text of ids, control tokens included."""
    out, last = [], 0
    for at in np.flatnonzero(ids >= tokenizer.n_vocab):
        out += [tokenizer.decode(ids[last:at].tolist()), START if ids[at] == tokenizer.n_vocab else STOP]
        last = at + 1
    return "".join([*out, tokenizer.decode(ids[last:].tolist())])


class _Reading:
    """What has been read of one conversation so far; long ones are never held whole."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, tokenizer, ids: np.ndarray, mask: np.ndarray) -> None:
        whole = _text(tokenizer, ids)
        role, text = whole[len(START):-len(STOP) - 1].split("\n", 1)
        learned = unescape(tokenizer.decode(ids[mask].tolist()))
        self.turns += 1
        self.chars += len(whole)
        self.learned_chars += len(learned)
        self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.learned.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.learned_chars, self.learned.hexdigest(), self.chars


def read_back(transcripts: DataFrame, tokenizer: str) -> DataFrame:
    """Digest of each conversation, decoded from formatted(): what it says and what is learned from it.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break for each
    turn), loss_chars and loss_sha256 of all text under the loss mask, and formatted_chars.
    Turns of equal number are taken in the order of their ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, now = load(tokenizer), None
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["loss_mask"]):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        rows.append(now.row())
                    now = _Reading(conv_id)
                now.add(bpe, ids.values.to_numpy(), ids_mask(mask))
            if rows:
                yield finished(rows)
        if now is not None:
            yield finished([now.row()])

    def ids_mask(mask: pa.Scalar) -> np.ndarray:
        return mask.values.to_numpy(zero_copy_only=False)

    return (transcripts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
            .select("conv_id", "ids", "loss_mask")
            .mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                              "loss_sha256 string, formatted_chars bigint"))
