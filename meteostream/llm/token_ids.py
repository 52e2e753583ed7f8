"""Byte-level BPE ids of documents as compact arrays, for files and matrices of token ids.

The vocabulary is a rank file (one base64 token and its rank a line).  Its ids fit 16 bits; the
first free id ends each document.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
ID_TYPE = np.dtype("<u2")

# How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space of this length is encoded by itself: the pattern above runs out of stack on it.  ``\s``
# has four control characters here that the pattern does not count as white space.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class DocumentEncoder:
    def __init__(self, ranks: str):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.end = max(tokens.values()) + 1
        if self.end > np.iinfo(ID_TYPE).max:
            raise ValueError("the vocabulary's ids do not fit 16 bits")
        self.encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.unsplit = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids and the end-of-document id."""
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last white space before a word belongs to what follows.
            end = space.end() - (space.end() < len(text))
            parts += [self.encoding.encode_to_numpy(text[at:space.start()], disallowed_special=()),
                      self.unsplit.encode_to_numpy(text[space.start():end], disallowed_special=())]
            at = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:], disallowed_special=()), [self.end]]).astype(ID_TYPE)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids[ids != self.end].tolist())
