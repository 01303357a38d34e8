"""Token ids and sentence ends of many texts at once, for use inside tasks."""

from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from trendweir.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    unique_inverse,
)
from trendweir.llm.texts import span_hashes, word_spans

# A worker forgets the words that it has encoded once they are this many, about 60 MB.
_WORD_CACHE_SIZE = 1_500_000

# A made-up text on which encoding word by word must agree with encoding at once.
_PROBE_TEXT = "It's 12 o'clock,  Zoë said.\n\n\tWe're late! Why? Because. \r\n"


class Tokens(NamedTuple):
    """The ids of some texts, by offsets, and the positions among them at which a sentence ends."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """A tokenizer in the JSON format of the `tokenizers` library. It adds no special tokens.

    With `by_word`, each different word is encoded once per worker and then looked up, which gives
    the same ids several times faster. It suits tokenizers that drop white space, fold case and
    take a run of letters as a unit.
    """

    def __init__(self, definition: str, by_word: bool = False) -> None:
        self._definition = definition
        self._by_word = by_word
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        if (
            self.encode(pa.array([_PROBE_TEXT])).ids.tolist()
            != self._encode(_PROBE_TEXT).ids
        ):
            raise ValueError(
                "this tokenizer reads white space or case, so it cannot go by word"
            )

    def __reduce__(self) -> tuple:
        return type(self), (self._definition, self._by_word)

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> Self:
        """Read a tokenizer's file, which only this machine needs to have."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode whole texts of valid UTF-8. Null is empty.

        A sentence ends with a word that ends in `.`, `!` or `?`, or that ends a line.
        """
        data, offsets = to_flat_bytes(texts)
        starts, ends = word_spans(data, offsets)
        if self._by_word:
            data, starts, ends = _normalize_words(data, starts, ends)
        last = data[ends - 1]
        following = np.append(data, np.uint8(0))[ends]
        closing = np.flatnonzero(_isin(last, b".!?") | _isin(following, b"\r\n"))
        if not self._by_word:
            return self._encode_texts(data, offsets, ends[closing])
        places, lengths = self._look_up(data, starts, ends)
        by_word = lengths_to_offsets(lengths)
        ids = self._ids[concat_ranges(places, lengths)]
        return Tokens(
            ids, by_word[np.searchsorted(starts, offsets)], by_word[closing + 1]
        )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_texts(
        self, data: np.ndarray, offsets: np.ndarray, stops: np.ndarray
    ) -> Tokens:
        character_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first_characters = np.searchsorted(character_starts, offsets)
        ids, token_starts, lengths = [], [], []
        for start, end, first in zip(
            offsets, offsets[1:], first_characters, strict=False
        ):
            encoding = self._encode(data[start:end].tobytes().decode())
            ids += encoding.ids
            token_starts += [first + begin for begin, _ in encoding.offsets]
            lengths.append(len(encoding))
        sentence_ends = np.searchsorted(character_starts[token_starts], stops)
        return Tokens(
            np.array(ids, dtype="<u4"), lengths_to_offsets(lengths), sentence_ends
        )

    def _encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of all words, and how many each has. Plain letters go straight to the model."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        ends = [0]
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                ids += [token.id for token in tokenize(word)]
            else:
                ids += self._encode(word).ids
            ends.append(len(ids))
        return ids, np.diff(ends)

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start among the remembered ones, and how many they are."""
        if len(self._hashes) > _WORD_CACHE_SIZE:
            self._forget()
        hashes, index = unique_inverse(span_hashes(data, starts, ends))
        slots = np.searchsorted(self._hashes, hashes)
        is_new = slots == len(self._hashes)
        is_new[~is_new] = self._hashes[slots[~is_new]] != hashes[~is_new]
        example = np.empty(len(hashes), dtype=np.int64)
        example[index] = np.arange(len(index))

        new = example[is_new]
        sizes = ends[new] - starts[new]
        spelled = to_binary_array(
            data[concat_ranges(starts[new], sizes)], lengths_to_offsets(sizes)
        )
        new_ids, lengths = self._encode_words(spelled.cast(pa.string()).to_pylist())

        gaps = slots[is_new]
        self._hashes = np.insert(self._hashes, gaps, hashes[is_new])
        self._starts = np.insert(
            self._starts, gaps, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, gaps, lengths)
        self._ids = np.concatenate([self._ids, np.array(new_ids, dtype="<u4")])
        slots += lengths_to_offsets(is_new)[:-1]
        return self._starts[slots][index], self._lengths[slots][index]

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype="<u4")


def _normalize_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewer different words: fold an initial capital, and split a closing mark from its letters.

    A capital before a non-ASCII character stays, as the two might be composed into one letter.
    """
    data = np.append(data, np.uint8(0))
    first = data[starts]
    data[
        starts[(first >= ord("A")) & (first <= ord("Z")) & (data[starts + 1] < 0x80)]
    ] += 32
    marked = np.flatnonzero(_isin(data[ends - 1], b".,!?") & (ends - starts > 1))
    before = data[ends[marked] - 2]
    marked = marked[(before >= ord("a")) & (before <= ord("z"))]
    marks = ends[marked] - 1
    return (
        data[:-1],
        np.insert(starts, marked + 1, marks),
        np.insert(ends, marked, marks),
    )


def _isin(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == member for member in members])
