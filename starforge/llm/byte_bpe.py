"""Token ids of a byte-level BPE tokenizer, worked out once for each distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken

from starforge.llm.arrow import BoundedCache

#: How byte-level BPE splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space inside or at the end of longer white space, before which a text can't be cut.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """Encodes texts as the ``tokenizers`` library does with the same JSON definition.

    The strings of added tokens, such as ``<|endoftext|>``, get these tokens' ids. A space that follows a word always begins
    a new part of the split, so a text is cut there and each word's ids are kept for the next
    time it occurs.
    """

    def __init__(self, definition: bytes):
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
        content = json.loads(definition)
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.added = {text: array("I", [number]).tobytes() for text, number in added.items()}
        self.apart = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        ranks = {
            bytes(byte_of[char] for char in token): number
            for token, number in content["model"]["vocab"].items() if token not in added
        }
        self.ordinary = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first = BoundedCache(self.whole, 20_000)
        self.later = BoundedCache(lambda word: self.whole(" " + word))

    def whole(self, text: str) -> bytes:
        return array("I", self.ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        ids, at = [], 0
        for token in self.apart.finditer(text):
            ids += self.between(text[at : token.start()]), self.added[token[0]]
            at = token.end()
        return b"".join([*ids, self.between(text[at:])])

    def between(self, text: str) -> bytes:
        """The ids of text without added tokens."""
        if INNER_SPACE.search(text):
            return self.whole(text)
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@lru_cache(maxsize=2)
def byte_bpe(definition: bytes) -> ByteBpe:
    """The encoder for a JSON definition, made once in each worker process."""
    return ByteBpe(definition)
