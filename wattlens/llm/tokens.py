"""Token ids of whole texts by a byte-level BPE file of the ``tokenizers`` library.

That library encodes word by word, and words repeat. Each text is cut at places
where a token always ends, each distinct piece is encoded once per Python worker,
and the ids of a text are put together from its pieces. They equal those of
encoding the text in one call. A text that holds the string of an added token, such
as ``<|endoftext|>``, is a single piece, since cuts would break that token.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattlens.llm.words import mix, place_weights, random_words, text_bytes

#: Pieces remembered by a worker, at about 30 bytes each, and their ids; a full memory starts afresh.
REMEMBERED, REMEMBERED_IDS = 4_000_000, 32_000_000

_VALUE = random_words(256, 5)
_SPACE, _LINE = 0x20, 0x0A


def _flags(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


_LETTER = _flags((0x41, 0x5A), (0x61, 0x7A))
_MARK = _flags((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_PRINTED = _flags((0x21, 0x7E))
#: First bytes of U+00C0 to U+024F, which are letters but for the two signs at U+00D7 and U+00F7.
_LEAD = _flags((0xC3, 0xC9))
_SIGN = _flags((0x97, 0x97), (0xB7, 0xB7))


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where a new piece may start.

    A token ends before a space unless the space lies within white space, between
    a letter and punctuation or a line end, and on both sides of a single line end.
    """

    def shifted(flags: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(flags)
        if by > 0:
            out[by:] = flags[:-by]
        else:
            out[:by] = flags[-by:]
        return out

    line, mark = data == _LINE, _MARK[data]
    lead = _LEAD[data]
    second = shifted(lead, 1) & ~(shifted(data == 0xC3, 1) & _SIGN[data])
    letter_ends = _LETTER[data] | second
    letter_starts = _LETTER[data] | shifted(second, -1)
    printed_before = shifted(_PRINTED[data] | letter_ends, 1)
    printed_after = shifted(_PRINTED[data] | letter_starts, -1)
    cut = (data == _SPACE) & (printed_before | printed_after)
    cut |= (mark | line) & shifted(letter_ends, 1)
    cut |= line & shifted(mark, 1)
    cut |= letter_starts & shifted(line & printed_before, 1)
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes text columns, remembering the pieces seen as a sorted table of their hashes."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        made, lengths = array("I"), np.zeros(len(pieces), np.int32)
        for at in range(0, len(pieces), 10_000):
            some = self.tokenizer.encode_batch_fast(pieces[at : at + 10_000], add_special_tokens=False)
            for k, encoded in enumerate(some, at):
                ids = encoded.ids
                lengths[k] = len(ids)
                made.extend(ids)
        starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, np.frombuffer(made, dtype=np.uint32)])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        inside = at < len(self.hashes)
        inside[inside] = self.hashes[at[inside]] == hashes[inside]
        return inside

    def _starts(self, texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Positions where pieces start: texts with an added token's string are not cut."""
        starts = _piece_starts(data, bounds)
        whole = np.zeros(len(texts), dtype=bool)
        for content in self.added:
            whole |= pc.match_substring(texts, content).fill_null(False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return starts
        text = np.searchsorted(bounds, starts, side="right") - 1
        return starts[~whole[text] | (starts == bounds[text])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (nulls have none)."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = self._starts(texts, data, bounds)
        sizes = np.diff(np.append(starts, len(data)))
        hashes = mix(np.add.reduceat(_VALUE[data] * place_weights(sizes), starts) + sizes.astype(np.uint64))
        found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(found) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        new = ~self._known(found)
        if new.any():
            raw = data.tobytes()
            at = first[new]
            pieces = [raw[a:b].decode() for a, b in zip(starts[at], starts[at] + sizes[at], strict=True)]
            self._learn(found[new], pieces)
        entry = np.searchsorted(self.hashes, found)[which]
        counts = self.lengths[entry].astype(np.int64)
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[entry] - (ends - counts), counts) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]


_workers: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder for a file."""
    if tokenizer_file not in _workers:
        _workers[tokenizer_file] = TextEncoder(tokenizer_file)
    return _workers[tokenizer_file]
