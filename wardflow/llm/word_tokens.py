"""Token ids of texts, found word by word.

A word here is any piece of text that its tokenizer encodes alike whatever stands around it.
Texts repeat their words, so a task encodes each one once and looks it up from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Characters of words that a task remembers; beyond them it forgets all and starts anew.
REMEMBERED = 1 << 22
#: Characters of the texts that are encoded together; a longer text is encoded alone.
TOGETHER = 1 << 19


class Lists:
    """Lists of numbers, laid end to end and read by position."""

    def __init__(self) -> None:
        self._values, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def extend(self, lists: list[list[int]]) -> None:
        values = np.fromiter(chain.from_iterable(lists), np.int32)
        ends = np.cumsum([len(one) for one in lists], dtype=np.int64) + self._ends[-1]
        self._values, self._ends = np.r_[self._values, values], np.r_[self._ends, ends]

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the lists at the positions `at`, end to end, and how many each has."""
        starts, sizes = self._ends[at], self._ends[at + 1] - self._ends[at]
        shift = starts - (np.cumsum(sizes) - sizes)
        return self._values[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


class _Numbered(dict):
    """Numbers words from 0 as they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class Words:
    """Remembers what `encode` gives for words: one or more lists of numbers for each."""

    def __init__(self, encode: Callable[[list[str]], tuple[list[list[int]], ...]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._characters = _Numbered(), 0
        self._lists = [Lists() for _ in self._encode([])]

    def take(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each list that words have: its numbers for all `words`, end to end, and how many each has."""
        if self._characters > REMEMBERED:
            self._forget()
        at = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        new, self._numbers.new = self._numbers.new, []
        for lists, more in zip(self._lists, self._encode(new), strict=True):
            lists.extend(more)
        self._characters += sum(map(len, new))
        return [lists.take(at) for lists in self._lists]


def token_ids(tokenizer: Tokenizer, words: list[str], merged: dict[str, str]) -> list[list[int]]:
    """The token ids of `words` by a tokenizer of the tokenizers library, without special tokens.

    For the words in `merged` all steps but the last are done: their letters only have to be merged.
    """
    found = {word: [token.id for token in tokenizer.model.tokenize(letters)] for word, letters in merged.items()}
    others = [word for word in words if word not in found]
    found.update(zip(others, (x.ids for x in tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
    return [found[word] for word in words]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of `values`; the runs lie end to end and may be empty."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def portions(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices whose texts have about TOGETHER bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // TOGETHER
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
            yield batch.slice(start, end - start)
