"""Subword tokenization with a published byte-level BPE vocabulary."""

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from spanwatch.llm.batches import concat_texts

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A space can only start a pre-token, so a word's subwords don't depend on its context.
# Pre-token length is capped because BPE merging takes quadratic time in that length.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}| "


def read_ranks(path: str | None = None) -> bytes:
    """Read a BPE ranks file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    ).read_bytes()


class SubwordTokenizer:
    """BPE tokenizer built from a ranks file, with an extra id, `end`, as the BOS/EOS token."""

    def __init__(self, ranks_file: bytes):
        pairs = map(bytes.split, ranks_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.end = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.opens_word = np.zeros(self.end + 1, bool)
        self.opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the subword ids of each word."""
        ids = self._encoding.encode_to_numpy(" " + concat_texts(words, " ")).astype(
            np.int32
        )
        offsets = np.append(np.flatnonzero(self.opens_word[ids]), len(ids))[
            : len(words) + 1
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


@lru_cache(maxsize=1)
def subwords_of(ranks_file: bytes) -> SubwordTokenizer:
    """Return the tokenizer for a ranks file, cached per process."""
    return SubwordTokenizer(ranks_file)
