"""Encode texts as token ids, tokenising each distinct word only once."""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridgecast.llm.batches import (
    dictionary_encode,
    flatten_to_bytes,
    to_list_array,
    sizes_to_offsets,
    to_string_array,
    translate,
)
from ridgecast.llm.words import WordCache

# Non-ASCII whitespace code points.
_UNICODE_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_PROBE_TEXT = "It's 12,345.6 km!  They'd say:\n\n\t'no'.\nÉté, œuf\xa0 (x_y) 日本語。 a<b ... \r\n end "
_BEFORE_SPACE, _BEFORE_MARK = 1, 2
# A plain unit consists only of Latin-1 letters, with an optional leading space.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_UNIT_PATTERN = re.compile(f" ?[{_LETTERS}]+")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class TextEncoder:
    """A ``tokenizers`` wrapper that returns the same ids as ``encode(text, add_special_tokens=False)``, but faster.

    Text is split into *units* at guaranteed pre-token boundaries: before a space or line feed that follows
    non-whitespace, and before punctuation that follows an ASCII letter. Each boundary depends only on the two
    adjacent characters. Raises ``ValueError`` if the tokenizer's pre-tokens span these boundaries.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo, self._spelling = WordCache(), self._plain_spelling()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        start_flags = dict.fromkeys(b" \n", _BEFORE_SPACE) | dict.fromkeys(
            punctuation.encode(), _BEFORE_MARK
        )
        start_flags |= dict.fromkeys("".join(added_tokens).encode(), 0)
        end_flags = dict.fromkeys(range(ord("!"), 256), _BEFORE_SPACE)
        end_flags |= dict.fromkeys(ascii_letters.encode(), _BEFORE_SPACE | _BEFORE_MARK)
        self._opens, self._closes = (
            bytes(flags.get(byte, 0) for byte in range(256))
            for flags in (start_flags, end_flags)
        )

        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the pre-tokens of {path} reach across blanks or punctuation"
            )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        units, unit_offsets = self.units(texts)
        indices, distinct_units = dictionary_encode(units)
        encoded = self.unit_ids(distinct_units).take(indices)
        token_ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[unit_offsets].astype(np.int64)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts losslessly into units, and return the flattened units and per-text offsets."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = translate(data[:-1], self._closes) & translate(
            data[1:], self._opens
        )
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        preceding_bytes = sum(
            data.take(after_multibyte - 1 - i, mode="clip").astype(np.int64) << 8 * i
            for i in range(3)
        )
        whitespace_codes = [
            int.from_bytes(chr(code_point).encode())
            for code_point in _UNICODE_WHITESPACE
        ]
        is_boundary[
            after_multibyte[
                np.isin(preceding_bytes, whitespace_codes)
                | np.isin(preceding_bytes & 0xFFFF, whitespace_codes)
            ]
        ] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_string_array(data, offsets), np.searchsorted(offsets, text_offsets)

    def unit_ids(self, distinct_units: pa.Array) -> pa.Array:
        """Return the list of token ids for each distinct unit, using the cache where possible."""
        return self._memo.get(distinct_units, self._tokenise)

    def _tokenise(self, units: pa.Array) -> pa.Array:
        is_plain = _PLAIN_UNIT_PATTERN.fullmatch
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        token_ids = [
            (
                [token.id for token in tokenize(unit.translate(char_map))]
                if char_map and is_plain(unit)
                else self._ids(unit)
            )
            for unit in units.to_numpy(zero_copy_only=False)
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(token_ids), "<u4"),
            sizes_to_offsets(np.fromiter(map(len, token_ids), np.int64)),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table from each plain-unit character to its normalised, pre-tokenised form.

        Normalisation and pre-tokenisation cost several times as much as the model, and the table bypasses both. It is
        empty, disabling this fast path, unless the tokenizer keeps letter sequences whole and maps each letter independently.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        char_map = {
            ord(character): "".join(pre_tokenize(character))
            for character in f" {_LETTERS}"
        }
        probes = (_LETTERS, f" {_LETTERS[::-1]}")
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        maps_per_character = all(
            pre_tokenize(probe) == [probe.translate(char_map)] for probe in probes
        )
        return (
            char_map
            if maps_per_character
            and not any(map(_PLAIN_UNIT_PATTERN.fullmatch, added_tokens))
            else {}
        )
