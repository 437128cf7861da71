"""Byte-level BPE token ids from a tokenizer's JSON file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
import tokenizers

#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def load(path: str) -> tiktoken.Encoding:
    """The tokenizer in a JSON file, with the same ids as the tokenizers library gives, several times as fast.

    Its special tokens are found in texts, as by default there. The file has to
    exist under this path on every worker.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def _patient(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    try:
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million blanks in a row are too many for its regular expression
        return np.array(_patient(tokenizer.name).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@functools.cache
def sentence_ends(path: str) -> np.ndarray:
    """For each token id, whether a sentence can end with it."""
    tokenizer = load(path)
    ends = np.zeros(tokenizer.n_vocab, dtype=bool)
    for i in range(tokenizer.n_vocab - len(tokenizer.special_tokens_set)):
        ends[i] = tokenizer.decode_single_token_bytes(i).rstrip(b" \"')")[-1:] in (b".", b"!", b"?", b"\n")
    return ends
