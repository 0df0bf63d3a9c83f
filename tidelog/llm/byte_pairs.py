"""Byte-level BPE by backtracking over dictionary matches, instead of replaying every merge.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes in isolation yields the same two tokens. The encoder greedily
takes the longest token compatible with the previous one and backtracks when there is none. Each
prefix has only one valid encoding, so no match is tried twice and, for a given vocabulary, the
running time is linear in the text length.
"""

import base64
import re
from array import array
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tidelog.llm.vocabularies import Memo
from tidelog.llm.workers import map_slices, map_values, encode_utf8

# Pre-tokenization pattern for GPT-2-style vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken treats them as unassigned, but `regex` may
# recognize them, so they are masked with a code point that will never be assigned.
_RECENT_UNICODE_PATTERN = re.compile(
    r"[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    r"\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f]"
)
_UNASSIGNED_CHAR = "\uffff"

# Together, these caches use about 160 MB per worker.
_WORD_CACHE_SIZE = 690_000
_PIECE_CACHE_SIZE = 40_000
_PAIR_CACHE_SIZE = 340_000
_NO_MERGE_RANK = float("inf")


class Vocabulary:
    """A BPE vocabulary that maps tokens to ranks.

    Token bytes are stored as Latin-1 strings so that the Aho-Corasick automaton can match them.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_pattern": self._pattern}

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token IDs.

        `SPLIT_PATTERN` starts a new piece at every space followed by a non-whitespace character.
        If that holds for all spaces in the text, a fast path splits on spaces and only runs the
        regex on uncached words.
        """
        if self._pattern.pattern == SPLIT_PATTERN:
            first, *rest = text.split(b" ")
            encoded_words = [
                self._encode_pieces(first),
                *map(self._words.__getitem__, rest),
            ]
            if all(encoded_words):
                return np.frombuffer(b"".join(encoded_words), np.int32)
        return np.frombuffer(self._encode_pieces(text), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each ID list to bytes, or to null if it is null or has a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _RECENT_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        masked = _RECENT_UNICODE_PATTERN.sub(_UNASSIGNED_CHAR, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, text: bytes) -> bytes:
        pieces = self._split(text.decode(errors="replace"))
        return b"".join(map(self._pieces.__getitem__, pieces))

    def _encode_word(self, word: bytes) -> bytes | None:
        """Encode a word with a leading space, or return None if the first piece is all whitespace."""
        first, *rest = self._split(" " + word.decode(errors="replace"))
        if first.isspace():
            return None
        if not rest:
            return self._encode_piece(first)
        return self._words[first[1:].encode()] + b"".join(
            map(self._pieces.__getitem__, rest)
        )

    def _encode_piece(self, piece: str) -> bytes:
        byte_str = piece.encode().decode("latin-1")
        tokens = [byte_str] if byte_str in self._ranks else self._backtrack(byte_str)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, byte_str: str) -> list[str]:
        # Matches are ordered by end index, so the last match for each start position is the longest.
        # Shorter matches are prefixes of it and don't need to be stored.
        candidates = [""] * len(byte_str)
        for end, token in self._automaton.iter(byte_str):
            candidates[end + 1 - len(token)] = token

        # Start with an empty sentinel so the first token also goes through the compatibility check,
        # since some tokens may be unreachable by merges.
        compatible = self._compatible
        longest_prefix = self._shorter
        tokens = [""]
        position = 0
        while position < len(byte_str):
            token = candidates[position]
            if not token:
                position -= len(tokens.pop())
                continue
            candidates[position] = longest_prefix[token]
            if compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
        return tokens[1:]

    def _longest_prefix(self, token: str) -> str:
        """Return the longest proper prefix of `token` in the vocabulary, or an empty string."""
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(filter(self._ranks.__contains__, prefixes), "")

    def _survive_merging(self, pair: tuple[str, str]) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, yields the same two tokens.

        Each token follows its own merge sequence unless a merge across the token boundary takes
        priority. Rank ties go to the leftmost merge.
        """
        left_steps = self._merges[pair[0]]
        right_steps = self._merges[pair[1]]
        if not (left_steps and right_steps):
            return bool(right_steps)
        i = j = 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < _NO_MERGE_RANK:
                i += 1
            else:
                return True

    def _merges_of(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each step in building `token`.

        The list is empty if the token is unreachable by merging its bytes.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(a + b, _NO_MERGE_RANK) for a, b in zip(parts, parts[1:])
            ]
            min_rank = min(ranks)
            if min_rank == _NO_MERGE_RANK:
                break
            steps.append((min_rank, parts[0], parts[-1]))
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (_NO_MERGE_RANK, token, token)] if parts == [token] else []

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _words(self) -> Memo:
        return Memo(self._encode_word, _WORD_CACHE_SIZE)

    @cached_property
    def _pieces(self) -> Memo:
        return Memo(self._encode_piece, _PIECE_CACHE_SIZE)

    @cached_property
    def _compatible(self) -> Memo:
        return Memo(self._survive_merging, _PAIR_CACHE_SIZE)

    @cached_property
    def _shorter(self) -> Memo:
        return Memo(self._longest_prefix, len(self._ranks))

    @cached_property
    def _merges(self) -> Memo:
        return Memo(self._merges_of, len(self._ranks))

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )


class BytePairCodec:
    """Column functions that encode and decode with one broadcast vocabulary.

    They run row by row without a shuffle, so duplicate rows, extra columns and empty DataFrames
    need no special handling.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token IDs, with no special tokens. Null yields no IDs."""
        broadcast_vocab = self._vocabulary
        return map_values(
            lambda raw: broadcast_vocab.value.encode(raw),
            "array<int>",
            encode_utf8(text),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes, or to null if `ids` is null or has a null or unknown ID."""
        broadcast_vocab = self._vocabulary
        return map_slices(
            lambda id_lists: broadcast_vocab.value.decode(id_lists), "binary", ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token `ids` and the bytes `decoded` from them.

        Chaining `encode` and `decode` instead would require two Python workers per task.
        """
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.BinaryArray) -> pa.StructArray:
            ids = pa.array(
                map(broadcast_vocab.value.encode, texts.to_pylist()),
                pa.list_(pa.int32()),
            )
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return map_slices(
            encode_and_decode, "ids array<int>, decoded binary", encode_utf8(text)
        )
