"""Turning texts into token ids with a file of the `tokenizers` library."""

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterdeck.llm import arrays

ID_TYPE = np.dtype("<u4")
_CACHE_SLOT_BITS = 21
_CACHE_IDS = 1 << 23
_KEY_BYTES = 23
_WORDS_PER_CALL = 128
_SEPARATOR = " ,"
# Punctuation that ends a word; the rest also occurs within contractions and special tokens.
_PUNCTUATION_MASK = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;?'))
# Shows whether a tokenizer ever looks beyond the end of a word.
_PROBE_TEXT = "It's one of the  two,\n in a café: e.g. 3.14 % of 2\u00a0000  is\t \u0301odd! 東京 <s> . "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels with the job, and the id that ends each document.

    No special tokens are added. The spelling of one within a text becomes its id, as it does in the library,
    unless `specials_as_text` is set.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> "Vocabulary":
        """Read the file `name` from `folder`, or else from the one in the variable TOKENIZER_DIR."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, specials_as_text)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and their bounds. Null counts as empty."""
        ids, bounds = _get_encoder(self.definition, self.specials_as_text).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _CachingEncoder:
    """Cuts texts at the ends of words, and asks the tokenizer only about pieces that it has not seen lately.

    The cache has a fixed size. Each slot holds a short piece's bytes and where its ids lie in a pool. A tokenizer
    whose results would change by such cuts is given whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._slots = np.zeros((1 << _CACHE_SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(_CACHE_IDS, ID_TYPE)
        self._used = 0
        self._separator_ids = self._ids_of(_SEPARATOR)
        self._by_word = len(self._separator_ids) == 1
        self._by_word &= self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids_of(_PROBE_TEXT)
        self._slots[:] = 0

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = arrays.unpack(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[bounds] = True
        if self._by_word:
            is_cut[3:-1] |= _word_boundary_mask(data)
        cuts = np.flatnonzero(is_cut)
        places = self._look_up(data, cuts).view(np.int64)
        firsts, counts = places >> 32, places & 0xFFFFFFFF
        return (
            self._pool[arrays.concat_ranges(firsts, counts)],
            arrays.lengths_to_offsets(counts)[np.searchsorted(cuts, bounds)],
        )

    def _look_up(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """For each piece, the start of its ids in the pool and their number, as the halves of a 64-bit word."""
        if self._used > _CACHE_IDS:
            self._slots[:], self._used = 0, 0
        starts, lengths = cuts[:-1], np.diff(cuts)
        keys = [
            arrays.read_uint64_prefixes(
                data, starts + skip, lengths.clip(max=_KEY_BYTES) - skip
            )
            for skip in (0, 8, 16)
        ]
        keys[2] |= lengths.clip(max=_KEY_BYTES + 1).astype(np.uint64) << 56
        mixed = arrays.scramble(
            arrays.scramble(arrays.scramble(keys[2]) + keys[1]) + keys[0]
        )
        slots = (mixed >> (64 - _CACHE_SLOT_BITS)).view(np.int64)
        *stored, places = self._slots.take(slots, axis=0).T.copy()
        missing = np.flatnonzero(
            (stored[0] != keys[0]) | (stored[1] != keys[1]) | (stored[2] != keys[2])
        )

        pieces = arrays.pack(data, cuts).take(missing).dictionary_encode()
        spellings = [
            piece.decode(errors="replace")
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        places[missing] = self._add_to_pool(spellings)[pieces.indices.to_numpy()]
        short = missing[lengths[missing] <= _KEY_BYTES]
        self._slots[slots[short]] = np.column_stack(
            [column[short] for column in (*keys, places)]
        )
        return places

    def _add_to_pool(self, pieces: list[str]) -> np.ndarray:
        """Encode pieces and give their places. Plain words go many to a call, with a separator after each."""
        is_plain = np.array(
            [
                self._by_word and piece[0] == " " and piece[1:].isalpha()
                for piece in pieces
            ],
            bool,
        )
        words = list(compress(pieces, is_plain))
        ids = array("I")
        for first in range(0, len(words), _WORDS_PER_CALL):
            ids.extend(
                self._ids_of(
                    _SEPARATOR.join([*words[first : first + _WORDS_PER_CALL], ""])
                )
            )
        separators = np.flatnonzero(np.isin(np.array(ids), self._separator_ids))
        firsts, stops = np.zeros((2, len(pieces)), np.int64)
        if len(separators) == len(words):
            firsts[is_plain], stops[is_plain] = (
                np.append(0, separators + 1)[:-1],
                separators,
            )
        else:
            is_plain[:] = False
        for index in np.flatnonzero(~is_plain):
            firsts[index] = len(ids)
            ids.extend(self._ids_of(pieces[index]))
            stops[index] = len(ids)

        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return (start + firsts) << 32 | (stops - firsts)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """From the fourth byte on: whether it is punctuation after a Latin letter, or a space after no white space.

    Beyond ASCII, the UTF-8 form of white space is two bytes from 0xC2, or three from 0xE1, 0xE2 or 0xE3. Two bytes
    from 0xC3 are a letter, but for the signs of multiplication and division.
    """
    third_last = data[:-3]
    second_last = data[1:-2]
    last = data[2:-1]
    current = data[3:]
    is_visible = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    lowered = last | 0x20
    is_letter = ((lowered >= ord("a")) & (lowered <= ord("z"))) | (
        (second_last == 0xC3) & (lowered != 0xB7)
    )
    return (is_visible & (current == 0x20)) | (is_letter & _PUNCTUATION_MASK[current])


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> _CachingEncoder:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _CachingEncoder(tokenizer)
