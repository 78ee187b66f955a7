"""Token ids of whole texts, with each distinct word tokenized once.

The tokenizer works within white space and splits letters, single digits and
other signs from each other, so a text's ids are those of its pieces in order.
Tasks cut the pieces out of the byte buffer, look them up in a table that the
worker process keeps, and run the tokenizer for new ones only.
"""

from __future__ import annotations

from array import array
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from freshtable.llm.words import Words, split_words, text_bytes

MAX_KNOWN_PIECES = 1_500_000
SLOT_BITS = 21

_LETTER, _DIGIT, _SIGN = 1, 2, 3
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[ord("a"):ord("z") + 1] = _LETTER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[128:] = _LETTER
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Bytes that need the whole tokenizer: control signs, the apostrophe (which it
# keeps with some letters) and "<" (which may begin a special token).
_ODD = np.zeros(256, bool)
_ODD[:32] = _ODD[[39, 60, 127]] = True
_ODD[[9, 10, 11, 12, 13]] = False
_LATIN = 0xC3                                  # first byte of the letters À to ÿ


def _byte_signs() -> dict[int, str]:
    """The printable sign that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {
        byte: chr(256 + k) for k, byte in enumerate(others)}


def split_pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Pieces in lower case, and which of them need the whole tokenizer."""
    raw, bounds = text_bytes(texts)
    data = _LOWER[raw]
    odd = _ODD[raw]
    high = np.flatnonzero(raw >= 128)
    if len(high):
        after = high > 0
        before = np.where(after, raw[high - after], 0)
        follows = before == _LATIN
        value = raw[high]
        good = (follows & (value < 0xC0) & (value != 0x97) & (value != 0xB7)) | (value == _LATIN)
        odd[high[~good]] = True
        capital = high[follows & (value < 0x9F)]
        data[capital] += 32
    words = split_words(raw, bounds)
    sums = np.concatenate(([0], np.cumsum(odd)))
    strange = sums[words.end] > sums[words.start]
    kind = _KIND[data]
    new = np.ones(len(kind), bool)
    new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    for low, high_end in zip(words.start[strange], words.end[strange], strict=True):
        new[low:high_end] = False
        data[low:high_end] = raw[low:high_end]
    new[words.start] = True
    new &= kind != 0
    start = np.flatnonzero(new)
    begins = np.zeros(len(data), bool)
    begins[words.start] = True
    last = np.cumsum(begins[start]) - 1                          # the word of each piece
    end = np.minimum(np.append(start[1:], len(data)), words.end[last]) if len(start) else start
    return Words(data, start, end, np.searchsorted(start, bounds)), strange[last]


class PieceTokenizer:
    """Token ids of pieces, remembered by the pieces' hashes.

    ``place`` has every known piece.  The slots hold one piece for each value of
    the hash's last bits and answer most lookups without Python code per piece.
    """

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.signs = _byte_signs()
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])
        self.slot_keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.slot_place = np.zeros(1 << SLOT_BITS, np.int32)

    def _places(self, pieces: Words, strange: np.ndarray) -> np.ndarray:
        hashes = pieces.hashes() ^ strange
        slot = (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
        place = self.slot_place[slot]
        missed = np.flatnonzero(self.slot_keys[slot] != hashes)
        if len(missed):
            keys, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            first = missed[first]
            found = np.fromiter(map(self.place.get, keys.tolist(), repeat(-1)), np.int32, len(keys))
            new = found < 0
            if new.any():
                found[new] = np.arange(len(self.place), len(self.place) + new.sum())
                self.place.update(zip(keys[new].tolist(), found[new].tolist(), strict=True))
                self._learn(pieces, first[new], strange[first[new]])
            place[missed] = found[back]
            self.slot_keys[slot[first]] = keys
            self.slot_place[slot[first]] = found
            lost = self.slot_keys[slot[first]] != keys      # two new pieces for one slot
            self.slot_keys[slot[first[lost]]] = 0
        return place

    def _learn(self, pieces: Words, new: np.ndarray, strange: np.ndarray) -> None:
        data = pieces.data.tobytes()
        text = data.decode("latin-1")                            # a character for every byte
        tokenize = self.model.tokenize
        for start, end, whole in zip(pieces.start[new].tolist(), pieces.end[new].tolist(), strange.tolist(),
                                     strict=True):
            if whole:
                self.ids.extend(self.whole.encode(data[start:end].decode(), add_special_tokens=False).ids)
            else:
                piece = text[start:end]
                if not piece.isascii():
                    piece = piece.translate(self.signs)
                self.ids.extend([token.id for token in tokenize(piece)])
            self.ends.append(len(self.ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids."""
        if len(self.place) > MAX_KNOWN_PIECES:
            self.forget()
        pieces, strange = split_pieces(texts)
        place = self._places(pieces, strange)
        known, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        begin, count = ends[place], ends[place + 1] - ends[place]
        total = np.concatenate(([0], np.cumsum(count)))
        source = np.arange(total[-1]) + np.repeat(begin - total[:-1], count)
        return known[source], total[pieces.first]


_open: dict[str, PieceTokenizer] = {}


def piece_tokenizer(path: str) -> PieceTokenizer:
    """The worker process's tokenizer for the vocabulary at ``path``."""
    if path not in _open:
        _open[path] = PieceTokenizer(path)
    return _open[path]


def release_tokenizers() -> None:
    """Free what the worker process remembers of earlier tasks."""
    _open.clear()
