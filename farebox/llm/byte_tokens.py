"""Token ids of texts in a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
# How the vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Both libraries agree on what is a letter, number or space among these characters. A text with any other character,
# or with a marker like <|...|>, goes to the library that defines the ids.
OTHER = "[^\t\n\r -~À-ÖØ-öø-ÿ]|<\\|"


class ByteEncoder:
    """Ids as ``tokenizers`` gives them, most of them found five times faster by ``tiktoken`` from the same ranks."""

    def __init__(self, folder: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, VOCABULARY + ".json"))
        with open(os.path.join(folder, VOCABULARY + ".tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.quick = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, OTHER).to_pylist()
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) if slow
                else self.quick.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)
                for text, slow in zip(texts.to_pylist(), odd, strict=True)]


@functools.cache
def byte_encoder(folder: str) -> ByteEncoder:
    """The encoder of this worker process for the vocabulary files in ``folder``."""
    return ByteEncoder(folder)
