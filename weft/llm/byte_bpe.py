"""Byte-level BPE from a tokenizer file, in the JSON form without a normaliser."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

# Splits text into the units within which bytes are merged.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The unit pattern backtracks over white space, so gaps of this length are cut out before it.
LONG_GAP = 100_000
_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        chars = _byte_of_char()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.coder = tiktoken.Encoding("byte-bpe", pat_str=UNITS, mergeable_ranks=ranks,
                                       special_tokens=special)
        self.special = tuple(special)
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}

    def encode(self, content: bytes) -> bytes:
        """Little-endian 32-bit ids of a UTF-8 text; strings of special tokens become those tokens."""
        text, found, start = content.decode("utf-8", "replace"), [], 0
        for gap in _GAP.finditer(text) if len(text) >= LONG_GAP else ():
            end = gap.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1  # its last character belongs to the next unit
            found += [self._ids(text[start:gap.start()]),
                      np.array(self.coder._encode_single_piece(text[gap.start():end]), "<u4").tobytes()]
            start = end
        return b"".join([*found, self._ids(text[start:])])

    def _ids(self, text: str) -> bytes:
        ids = self.coder.encode_to_numpy(text, allowed_special=set(self.special), disallowed_special=())
        return ids.astype("<u4", copy=False).tobytes()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def loaded(definition: str) -> ByteBpe:
    """One coder per worker process and tokenizer, for all of the worker's tasks."""
    return ByteBpe(definition)


def shared_definition(spark: SparkSession, path: str):
    """The tokenizer file, read once and sent to the executors (a file of fixed size)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
