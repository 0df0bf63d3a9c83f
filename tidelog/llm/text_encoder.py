"""Batch text encoding with a tokenizer from the `tokenizers` library."""

import struct
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from tidelog.llm.vocabularies import Memo

_STEM_CACHE_SIZE = 1_390_000
_OTHER_CACHE_SIZE = 100_000

# Used to detect whether a tokenizer treats case, whitespace or punctuation as part of a word.
_PROBE_TEXT = "One TWO,  three.\n4 5. it 's it's\t(é) É, straße etc.) x<|endoftext|>! "
_TRAILING_PUNCTUATION = b'.,;:!?)"#$%&*'


class TextEncoder:
    """A tokenizer wrapper that appends `eos_token_id` to each encoded text.

    `by_word` encodes each distinct word once, which is many times faster. It requires a tokenizer
    that lowercases, drops whitespace and splits punctuation from letters; others raise ValueError.
    """

    def __init__(self, path: str, eos_token_id: int, *, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self.id_count = max(*self._tokenizer.get_vocab().values(), eos_token_id) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._end = self._pack([eos_token_id])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in added_tokens)]
        ).encode()
        if self.encode(pa.array([probe])).to_pylist() != [
            self._encode_whole(probe) + self._end
        ]:
            raise ValueError(f"{path} gives other ids if it is applied word by word")

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(TextEncoder, name)
        }

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each UTF-8 text as token ids followed by the EOS id, packed as `id_type`."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.view(pa.string()))
            dict_encoded = words.values.view(pa.binary()).dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ids = pa.array(map(self._encode_word, distinct_words), pa.binary())
            ids_per_text = pa.ListArray.from_arrays(
                words.offsets, ids.take(dict_encoded.indices)
            )
            encoded = pc.binary_join(ids_per_text, b"")
        else:
            encoded = pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(encoded, self._end, b"")

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word, reusing its cached stem across case and trailing punctuation variants."""
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        ids = self._stems[stem.lower()]
        if ids is None:
            return self._others[word]
        return ids if stem is word else ids + self._others[word[len(stem) :]]

    def _encode_stem(self, stem: bytes) -> bytes | None:
        """Encode an alphabetic stem directly with the model. Return None for any other input."""
        letters = stem.decode(errors="replace")
        if not (letters.isalpha() and unicodedata.is_normalized("NFC", letters)):
            return None
        normalized = [*map(self._letters.__getitem__, letters)]
        if None in normalized:
            return None
        return self._pack(
            [token.id for token in self._model.tokenize("".join(normalized))]
        )

    def _spell(self, letter: str) -> str | None:
        """Return a letter's normalized mid-word form, or None if the pre-tokenizer splits on it."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        pieces = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
        return pieces[0][0][1:-1] if len(pieces) == 1 else None

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._pack(encoding.ids)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _stems(self) -> Memo:
        return Memo(self._encode_stem, _STEM_CACHE_SIZE)

    @cached_property
    def _others(self) -> Memo:
        return Memo(self._encode_whole, _OTHER_CACHE_SIZE)

    @cached_property
    def _letters(self) -> Memo:
        return Memo(self._spell, _OTHER_CACHE_SIZE)
