"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# split pattern of the vocabulary, as published with it
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
SAME_VOCABULARY = "byte_bpe_50k.json"


@functools.cache
def encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as f:
        pairs = (line.split() for line in f if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@functools.cache
def patient_encoding(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, SAME_VOCABULARY))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's token ids as unsigned 32-bit numbers; a null text has none.

    The fast encoder gives up on a million blanks in a row; the slower one of the same vocabulary does not.
    """
    try:
        return encoding(folder).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        return np.array(patient_encoding(folder).encode(text, add_special_tokens=False).ids, np.uint32)
