"""Token ids of texts by the public byte-level BPE vocabulary with 50,257 ids."""

from __future__ import annotations

import base64
import os

import tiktoken

SPECIAL = "<|endoftext|>"
SPECIAL_ID = 50256
#: How the vocabulary cuts texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Turns texts into little-endian 32-bit ids.

    ``folder`` holds ``byte_bpe_50k.tiktoken``. Each text goes to the model whole: a call for
    each word costs more than merging its bytes, also if the ids of known words are kept.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.model = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID}
        )

    def ids(self, text: str | None) -> bytes:
        """Four bytes for each token of ``text``; none for null."""
        if not text:
            return b""
        return self.model.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
