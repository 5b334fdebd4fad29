"""Encode text with a ``tokenizers`` file, tokenizing each distinct word once per batch."""

import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from serialis.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    split_at_byte_pairs,
    slice_by_text_bytes,
)

# Larger slices contain more repeated words, so deduplication saves more work.
ENCODING_SLICE_BYTES = 40 << 20
_LIBRARY_CALL_BYTES = 64 << 10

# Latin and Cyrillic letters whose normalized form does not depend on adjacent letters.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PLAIN_WORD_PATTERN = re.compile(f" ?{_LETTER_PATTERN}+")
# Covers each kind of position where ``_word_boundary_table`` does or does not split.
_PROBE_TEXT = (
    "It's  Größe, élan.\n\nThe end!\n Да? 12 345; x.y:\t z \n\nA.\nb,\n\n(c) d...  \n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that no token spans.

    Assumes that the tokenizer separates letters, punctuation and whitespace.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[0x21:0x7F, ord(" ")] = is_boundary[0x21:0x7F, ord("\n")] = True
    # Final bytes of non-ASCII characters, excluding those that can end a whitespace character.
    space_bytes = {
        chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()
    }
    is_boundary[sorted(set(range(0x80, 0xC0)) - space_bytes), ord(" ")] = True
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?#$%&*"))] = (
        True
    )
    return is_boundary


class Encoder:
    """Encodes texts, matching the tokenizer's output with ``add_special_tokens=False``.

    The tokenizer file is read once and serialized with the tasks. If tokens never cross word
    boundaries, as with common byte-level tokenizers, each distinct word is encoded only once. This
    is checked against a probe text; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text("utf-8")

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def _prepared(self, text: str) -> str:
        """Normalize and pre-tokenize a text into the symbols that the tokenizer's model expects."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    @cached_property
    def _symbols(self) -> dict[int, str]:
        letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x500))))
        space = self._prepared(" a").removesuffix(self._prepared("a"))
        return {ord(" "): space} | {
            ord(letter): self._prepared(letter) for letter in letters
        }

    @cached_property
    def _keeps_words_apart(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [_PROBE_TEXT, *(f"a {token} b{token}." for token in added_tokens)]
        return self._by_word(pa.array(probes)).to_pylist() == self._whole(probes)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _words(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing plain ones directly to the model to skip costly offset tracking."""
        tokenize = self._tokenizer.model.tokenize
        symbols = self._symbols
        is_plain = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = iter(
            self._whole([word for word, plain in zip(words, is_plain) if not plain])
        )
        return [
            (
                [token.id for token in tokenize(word.translate(symbols))]
                if plain
                else next(fallback_ids)
            )
            for word, plain in zip(words, is_plain)
        ]

    @staticmethod
    def _in_portions(texts: pa.Array, encode: Callable[[list], list]) -> pa.ListArray:
        ids, counts = [np.zeros(0, np.int32)], []
        for chunk in slice_by_text_bytes(texts, _LIBRARY_CALL_BYTES):
            id_lists = encode(texts[chunk].to_numpy(zero_copy_only=False).tolist())
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            counts += map(len, id_lists)
        return to_list_array(np.concatenate(ids), sizes_to_offsets(counts))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_at_byte_pairs(texts, _word_boundary_table())
        ids, word_offsets = words.expand(
            self._in_portions(words.vocabulary, self._words)
        )
        return to_list_array(ids, word_offsets[words.bounds])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        if self._keeps_words_apart:
            return self._by_word(texts)
        return self._in_portions(texts, self._whole)
