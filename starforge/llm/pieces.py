"""SentencePiece encoding and decoding over an automaton of all pieces.

One pass of an Aho-Corasick automaton over a word names every piece that ends at each position. For
vocabularies with unigram scores, each position keeps the piece with the best total score up
to it. For vocabularies made by merging pairs (BPE), it keeps the piece that merging would end
with there, which is the one that merging leaves beside what the position before holds.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrow import BoundedCache
from starforge.llm.byte_bpe import tokenizer_file
from starforge.session import table_path

#: Stands for a space inside pieces.
SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary(NamedTuple):
    """What a model file says: each piece with its score, the ids of the 256 bytes, the unknown id."""

    pieces: tuple[tuple[str, float, int], ...]
    byte_ids: tuple[int, ...]
    unknown: int
    merging: bool


def read_vocabulary(path: str, merging: bool = True) -> Vocabulary:
    """Read a SentencePiece model file. ``merging`` is false for unigram models."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids, pieces = {}, []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            byte_ids[int(piece[1:-1], 16)] = number
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            pieces.append((piece, model.get_score(number), number))
    return Vocabulary(tuple(pieces), tuple(byte_ids[i] for i in range(256)) if byte_ids else (), model.unk_id(), merging)


class Encoder:
    """Encodes texts to ids, and ids to texts, as the ``sentencepiece`` library does."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.chars = {piece for piece, _, _ in vocabulary.pieces if len(piece) == 1}
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self.apart = lru_cache(maxsize=1 << 18)(self.stay_apart)
        self.automaton = ahocorasick.Automaton()
        if vocabulary.merging:
            self.learn_merges()
        else:
            for piece, score, number in vocabulary.pieces:
                self.automaton.add_word(piece, (number, len(piece), score))
        self.automaton.make_automaton()
        known = {number: piece.replace(SPACE, " ").encode() for piece, _, number in vocabulary.pieces}
        known |= {number: bytes([byte]) for byte, number in enumerate(vocabulary.byte_ids)}
        known[vocabulary.unknown] = " ⁇ ".encode()
        self.bytes_of = [known.get(number, b"") for number in range(max(known) + 1)]
        self.of_unit = BoundedCache(self.encode_unit)
        self.of_word = BoundedCache(lambda word: self.encode_unit(SPACE + word))

    def learn_merges(self) -> None:
        """Find the two pieces that each longer piece is merged from, the earliest merge first."""
        known = {}
        for rank, (piece, score, number) in enumerate(sorted(self.vocabulary.pieces, key=lambda p: (len(p[0]) > 1, -p[1], p[2]))):
            if len(piece) == 1:
                self.rank[number] = -1
            else:
                for at in range(1, len(piece)):
                    pair = known.get(piece[:at]), known.get(piece[at:])
                    if None not in pair and self.stay_apart(*pair):
                        self.rank[number], self.halves[number], self.merges[pair] = rank, pair, rank
                        break
                else:
                    continue
            known[piece] = number
            self.automaton.add_word(piece, (number, len(piece)))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these pieces side by side.

        Their merges are undone, the latest first. No earlier merge may have joined the parts
        that face each other.
        """
        limit = 1 << 60
        while True:
            if self.merges.get((left, right), limit) < limit:
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:  # of two equal merges, the left one comes first
                limit, right = b + 1, self.halves[right][0]

    def by_merges(self, unit: str) -> list[tuple[int, int]]:
        """For each position, the piece that ends there, and its length, when merging stops there."""
        best: list = [None] * (len(unit) + 1)
        if not self.chars.issuperset(unit):
            best = [None, *[None if char in self.chars else (-1, 1) for char in unit]]
        apart, done = self.apart, -1
        for end, found in self.automaton.iter(unit):
            if end != done:
                start = end + 1 - found[1]
                if not start or (before := best[start][0]) < 0 or apart(before, found[0]):
                    best[end + 1], done = found, end
        return best

    def by_scores(self, unit: str) -> list[tuple[int, int]]:
        """For each position, the piece that ends there, and its length, in the best split up to it."""
        best: list = [None] + [(-1, 1)] * len(unit)
        total, ends = [0.0] * (len(unit) + 1), [[] for _ in range(len(unit) + 1)]
        for end, found in self.automaton.iter(unit):
            ends[end + 1].append(found)
        for end in range(1, len(unit) + 1):
            total[end] = total[end - 1] - 1e6  # a character that no piece has
            for number, length, score in ends[end]:
                if total[end - length] + score > total[end]:
                    total[end], best[end] = total[end - length] + score, (number, length)
        return best

    def encode_unit(self, unit: str) -> bytes:
        """Ids of a run of spaces with the word after it, which no piece goes beyond."""
        best = self.by_merges(unit) if self.vocabulary.merging else self.by_scores(unit)
        ids: list[int] = []
        at = len(unit)
        while at:
            number, length = best[at]
            at -= length
            if number >= 0:
                ids.append(number)
            elif self.vocabulary.byte_ids:
                ids.extend(self.vocabulary.byte_ids[byte] for byte in reversed(unit[at].encode()))
            else:
                ids.append(self.vocabulary.unknown)
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit numbers."""
        if not text:
            return b""
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return b"".join(map(self.of_unit.__getitem__, UNITS.findall(SPACE + text.replace(" ", SPACE))))
        return b"".join(map(self.of_word.__getitem__, text.split(" ")))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of a vocabulary, made once in each worker process."""
    return Encoder(vocabulary)


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    encode_text = encoder(vocabulary).encode
    found = [encode_text(value or "") for value in texts.to_pylist()]
    ends = np.cumsum([0, *[len(ids) // 4 for ids in found]]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype=np.int32))


def decode_batch(rows: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    decode_ids = encoder(vocabulary).decode
    ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
    return pa.array([decode_ids(part.tolist()) for part in np.split(ids, ends[:-1])][: len(rows)], pa.string())


def encode_pieces(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids of each whole text; none for one that is NULL or empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, vocabulary)

    return encode(text)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that each array of ids stands for."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return decode_batch(rows, vocabulary)

    return decode(ids)


def encode_and_verify(text: Column, vocabulary: Vocabulary) -> Column:
    """``ids`` of each whole text, and ``restored``: whether decoding them gives the text back.

    Spark would encode each text twice for a column of ids beside one that decodes them.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def verify(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, vocabulary)
        restored = pc.equal(decode_batch(ids, vocabulary), texts.fill_null("").cast(pa.string()))
        return pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])

    return verify(text)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored`` (whether decoding them gives the text back) of each row."""
    found = encode_and_verify(F.col("text"), vocabulary)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.ids", "found.restored")


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents table with the model ``piece_bpe_32k.model`` and decode it again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return encode_documents(docs, read_vocabulary(tokenizer_file("piece_bpe_32k.model")))
