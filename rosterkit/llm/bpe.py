"""Byte-level BPE encoding and decoding of text columns.

Merging the pair of lowest rank again and again, as BPE is defined, takes quadratic time in
the length of a piece, so only short pieces such as words are encoded that way. In longer ones an
Aho-Corasick automaton over the vocabulary finds the longest token from any byte, and the encoder
walks through the piece by longest tokens. Two tokens may stand side by side only if BPE would split their joined bytes just there; a
sequence in which all neighbours may do so is the one that merging gives. Dead ends are left
by going back one token and are never entered again, so the time is linear. Which tokens may
be neighbours, and the tokens of short pieces seen lately, are remembered until a task ends.

A null text encodes to an empty list and a null list decodes to empty bytes. Each row is encoded by
itself, so repeated rows get the same ids.
"""

from __future__ import annotations

import base64
import sys
import weakref
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from rosterkit.llm.columns import frees_memory, parts

# Splits a text into pieces that are encoded separately: contractions, words, numbers, other
# marks, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
SHORT = 32  # letters of the longest piece that is merged by definition and whose tokens are remembered


class Vocabulary:
    """The tokens of a ``.tiktoken`` file, given as its lines; all that decoding needs."""

    def __init__(self, rank_lines: bytes):
        fields = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        by_rank = [self.tokens.get(i, b"") for i in range(max(self.tokens, default=-1) + 1)]
        self.by_rank = pa.array(by_rank, pa.binary())

    def decode(self, lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of token ids, joined."""
        lists = lists.fill_null([])
        joined = self.by_rank.take(lists.flatten())
        lengths = np.asarray(lists.value_lengths())
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
        offsets = pa.py_buffer(np.ascontiguousarray(at[ends], np.int32))
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, offsets, joined.buffers()[2]])


class BytePairEncoder(Vocabulary):
    """Encodes texts as well."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__(rank_lines)
        self.pieces = regex.compile(pattern).findall
        self.halves: dict[int, list[int]] = {}
        self.reach = max(map(len, self.ranks), default=0)
        own = weakref.ref(self)  # caches that hold the encoder would keep it in memory after its task
        self.may_follow = lru_cache(1 << 16)(lambda left, right: own()._may_follow(left, right))
        self.encode_short = lru_cache(1 << 17)(lambda piece: own()._encode_short(piece))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds tokens in long pieces; many texts have none, so it is built when first needed."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():  # Latin-1 maps each byte to one character
            automaton.add_word(token.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def shorter(self) -> dict[int, int]:
        """For each token the next shorter one that begins alike."""
        found = {}
        for token, rank in self.ranks.items():
            heads = (token[:n] for n in range(len(token) - 1, 0, -1))
            if head := next((head for head in heads if head in self.ranks), None):
                found[rank] = self.ranks[head]
        return found

    def merge(self, piece: bytes, parts: int = 1) -> list[int]:
        """BPE by its definition, until no more than ``parts`` are left; used on short byte strings only."""
        rank_of, never = self.ranks.get, len(self.ranks) + 1 << 32
        ends = list(range(len(piece) + 1))
        merges = [rank_of(piece[i:i + 2], never) for i in range(len(piece) - 1)]  # of each part with the next
        while len(merges) >= parts and (rank := min(merges)) != never:
            at = merges.index(rank)
            del merges[at], ends[at + 1]
            if at < len(merges):
                merges[at] = rank_of(piece[ends[at]:ends[at + 2]], never)
            if at:
                merges[at - 1] = rank_of(piece[ends[at - 1]:ends[at + 1]], never)
        return [self.ranks[piece[start:end]] for start, end in zip(ends, ends[1:])]

    def _encode_short(self, text: str) -> bytes:
        piece = text.encode()
        return array("i", [self.ranks[piece]] if piece in self.ranks else self.merge(piece)).tobytes()

    def _halves(self, token: int) -> list[int]:
        """The two tokens whose merge makes a token of several bytes."""
        if token not in self.halves:
            self.halves[token] = self.merge(self.tokens[token], 2)
        return self.halves[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether BPE never merges across the border of two tokens.

        Takes their merges back, the latest first. What then meets at the border must not have
        had a merge of its own that comes before the one taken back; of equal ones the left
        comes first.
        """
        before = len(self.ranks) + 1 << 32
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], before) < before:
                return False
            made = [token if len(self.tokens[token]) > 1 else -1 for token in (left, right)]
            if made[0] > made[1]:
                before, left = left, self._halves(left)[1]
            elif made[1] >= 0:
                before, right = right + 1, self._halves(right)[0]
            else:
                return True

    def _longest(self, letters: str, start: int) -> int:
        return next(self.automaton.iter_long(letters[start:start + self.reach]))[1]

    def encode_piece(self, text: str) -> bytes:
        """The ids of a piece as 32-bit integers, the most compact form to remember."""
        piece = text.encode()
        if piece in self.ranks:
            return self.ranks[piece].to_bytes(4, sys.byteorder)
        letters = piece.decode("latin-1")
        longest = [token for _, token in self.automaton.iter_long(letters)]  # end to end
        if all(map(self.may_follow, longest, longest[1:])):
            return array("i", longest).tobytes()
        found: list[int] = []
        dead: set[int] = set()
        starts = accumulate((len(self.tokens[token]) for token in longest), initial=0)
        greedy = dict(zip(starts, longest))
        at, token = 0, greedy[0]
        while True:
            end = at + len(self.tokens[token])
            if end not in dead and (not found or self.may_follow(found[-1], token)):
                found.append(token)
                if end == len(piece):
                    break
                at = end
                token = greedy[at] if at in greedy else self._longest(letters, at)
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = found.pop()
                at -= len(self.tokens[token])
        return array("i", found).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts = [self.encode_short(piece) if len(piece) <= SHORT else self.encode_piece(piece) for piece in self.pieces(text)]
        return np.frombuffer(b"".join(parts), np.int32)


def share_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """Send a vocabulary file, of about a megabyte, to every executor."""
    with open(rank_file, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def token_encoder(ranks: Broadcast, pattern: str = SPLIT_PATTERN):
    """A function from a text column to a column of token ids, without special tokens."""

    @arrow_udf("array<int>")
    @frees_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(ranks.value, pattern)  # goes with its caches when the task ends
        for texts in parts(batches):
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            offsets = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode


def token_decoder(ranks: Broadcast):
    """A function from a column of token ids to a column of the bytes they stand for."""

    @arrow_udf("binary")
    @frees_memory
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(ranks.value)
        for ids in parts(batches):
            yield vocabulary.decode(ids)

    return decode
