"""Token ids of whole texts by a given tokenizer file, for many texts at once.

A tokenizer that lower-cases, drops white space and then merges byte pairs within words
gives every word the same ids wherever it stands. So a batch of texts is cut into words by array operations, words
met before are looked up by their hash, and the byte pairs of all new words are merged together, one merge a word and
step. Words with anything unusual in them, such as combining marks or special tokens, go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm.shingles import mixed, step_powers
from orderlake.llm.tables import text_buffer, text_slices

# Words and ids that a worker remembers, the longest word merged here, and the bytes of text encoded at once.
_REMEMBERED = 1 << 19
_REMEMBERED_IDS = 1 << 22
_LONGEST = 64
_SLICE_BYTES = 1 << 20
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _LETTER, _DIGIT, _OTHER, _UNUSUAL = range(5)
_NO_RANK = np.int32(2**31 - 1)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each character below U+0280 its kind, and its lower-case form."""
    kinds, lower = np.full(0x280, _UNUSUAL, np.uint8), np.arange(0x280, dtype=np.uint16)
    for code in range(0x280):
        char = chr(code)
        low = char.lower()
        category = unicodedata.category(char)
        same_length = len(low) == 1 and ord(low) < 0x280 and (ord(low) < 0x80) == (code < 0x80)
        if char in " \t\n\r":
            kinds[code] = _SPACE
        # An apostrophe may begin a contraction, which is a word of its own.
        elif same_length and not char.isspace() and category[0] != "C" and char != "'" and unicodedata.normalize("NFC", char) == char:
            kinds[code], lower[code] = {"L": _LETTER, "N": _DIGIT}.get(category[0], _OTHER), ord(low)
    return kinds, lower


_KINDS, _LOWER = _character_tables()
_BYTE_KINDS = np.concatenate([_KINDS[:128], np.full(128, _UNUSUAL, np.uint8)])
_BYTE_LOWER = np.concatenate([_LOWER[:128], np.arange(128, 256)]).astype(np.uint8)
_BYTE_DRAW = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Places:
    """Places of 64-bit keys in a list, found for many keys at once; a taken slot leads to the next one."""

    def __init__(self, most: int):
        self.bits = (2 * most - 1).bit_length()
        self.keys, self.places = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slots = self._slots(keys)
        found = self.places[slots]
        left = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & (len(self.keys) - 1)
            found[left] = self.places[slots]
            more = (found[left] >= 0) & (self.keys[slots] != keys[left])
            left, slots = left[more], slots[more]
        return found

    def add(self, keys: np.ndarray, places: np.ndarray) -> None:
        """Add different keys that are not yet there."""
        slots = self._slots(keys)
        while len(keys):
            free = self.places[slots] < 0
            self.keys[slots[free]], self.places[slots[free]] = keys[free], places[free]
            left = self.places[slots] != places
            keys, places, slots = keys[left], places[left], (slots[left] + 1) & (len(self.keys) - 1)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class WordEncoder:
    """Encodes batches of texts, for tokenizers that drop white space and so never join two words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        split = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        # Any other kind of word-level tokenizer encodes all words itself.
        self.merges_here = split == _SPLIT and model.get("end_of_word_suffix") == "</w>"
        if self.merges_here:
            vocabulary, merges = model["vocab"], model["merges"]
            # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = [byte for byte in range(256) if byte not in shown]
            names = {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(others)}
            self.inner = np.array([vocabulary[names[byte]] for byte in range(256)], np.uint32)
            self.last = np.array([vocabulary[names[byte] + "</w>"] for byte in range(256)], np.uint32)
            pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.uint64).reshape(-1, 3)
            self.merged = np.append(pairs[:, 2], 0).astype(np.uint32)
            self.pairs = _Places(len(pairs))
            self.pairs.add(pairs[:, 0] << np.uint64(32) | pairs[:, 1], np.arange(len(pairs), dtype=np.int32))
        self._forget()

    def _forget(self) -> None:
        self.words, self.known = _Places(_REMEMBERED), 0
        self.starts, self.counts = np.zeros(_REMEMBERED, np.int64), np.zeros(_REMEMBERED, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _remember(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        new = slice(self.known, self.known + len(hashes))
        self.words.add(hashes, np.arange(new.start, new.stop, dtype=np.int32))
        self.counts[new] = counts
        self.starts[new] = self.used + np.cumsum(counts) - counts
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.known, self.used = new.stop, self.used + len(ids)

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = self.pairs.find(first.astype(np.uint64) << np.uint64(32) | second)
        return np.where(found < 0, _NO_RANK, found)

    def _merge(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Remember the ids of new words, given by their bytes in ``data``."""
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        letters = data[np.minimum(starts[:, None] + np.arange(width), len(data) - 1)]
        symbols = np.where(np.arange(width) == lengths[:, None] - 1, self.last[letters], self.inner[letters])
        ranks = np.full((len(starts), width - 1), _NO_RANK, np.int32)
        paired = inside[:, 1:]
        ranks[paired] = self._ranks(symbols[:, :-1][paired], symbols[:, 1:][paired])
        while len(symbols):
            rows = np.arange(len(symbols))
            at = ranks.argmin(axis=1) if ranks.shape[1] else None
            best = ranks[rows, at] if ranks.shape[1] else np.full(len(rows), _NO_RANK)
            done = best == _NO_RANK
            if done.any():
                self._remember(hashes[done], lengths[done], symbols[done][np.arange(symbols.shape[1]) < lengths[done][:, None]])
                if done.all():
                    return
                keep = ~done
                symbols, ranks, lengths, hashes, at, best = (x[keep] for x in (symbols, ranks, lengths, hashes, at, best))
                rows = np.arange(len(symbols))
            symbols[rows, at] = self.merged[best]
            columns = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, columns + (columns > at[:, None]), axis=1)
            columns = np.arange(ranks.shape[1] - 1)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            lengths = lengths - 1
            for place, has in ((at - 1, at > 0), (at, at + 1 < lengths)):
                row, column = rows[has], place[has]
                ranks[row, column] = self._ranks(symbols[row, column], symbols[row, column + 1])

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(data)
        kind, low = _BYTE_KINDS[data], _BYTE_LOWER[data]
        pairs = np.flatnonzero((data >= 0xC2) & (data < 0xCA))
        code = (data[pairs].astype(np.int64) & 31) << 6 | data[pairs + 1] & 63
        kind[pairs] = kind[pairs + 1] = _KINDS[code]
        low[pairs], low[pairs + 1] = 0xC0 | _LOWER[code] >> 6, 0x80 | _LOWER[code] & 63
        # Special tokens begin with these two characters.
        kind[np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))] = _UNUSUAL

        begins_text = np.zeros(size + 1, bool)
        begins_text[offsets] = True
        word = kind != _SPACE
        begins = word.copy()
        begins[1:] &= ~word[:-1] | begins_text[1:size]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | begins_text[1:size]
        first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        odd = after - first > _LONGEST
        if self.merges_here:
            odd[np.searchsorted(first, np.flatnonzero(kind == _UNUSUAL), side="right") - 1] = True
        else:
            odd[:] = True
        covered = np.zeros(size + 1, np.int8)
        covered[first[odd]] += 1
        covered[after[odd]] -= 1
        covered = np.cumsum(covered[:size], dtype=np.int8).view(bool)
        low[covered] = data[covered]

        # Within other words a change of kind begins a new one, and every digit stands alone.
        new = np.zeros(size, bool)
        new[1:] = kind[1:] != kind[:-1]
        new |= (kind == _DIGIT) & ((data < 0x80) | (data >= 0xC0))
        begins |= new & word & ~covered
        ends[:-1] |= begins[1:] & word[:-1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1

        up, down = step_powers(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_DRAW[low] * up[:size], out=total[1:])
        odd = covered[starts]
        hashes = mixed((total[stops] - total[starts]) * down[starts] + odd.astype(np.uint64))
        places = self.words.find(hashes)
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            _, each = np.unique(hashes[unknown], return_index=True)
            each = unknown[each]
            if self.known + len(each) > _REMEMBERED or self.used > _REMEMBERED_IDS:
                self._forget()
                _, each = np.unique(hashes, return_index=True)
            lengths = stops[each] - starts[each]
            for shortest, longest in ((0, 8), (8, 16), (16, _LONGEST)):
                some = each[~odd[each] & (lengths > shortest) & (lengths <= longest)]
                if len(some):
                    self._merge(low, hashes[some], starts[some], stops[some] - starts[some])
            some = each[odd[each]]
            if len(some):
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[some], stops[some])]
                found = [encoding.ids for encoding in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
                self._remember(hashes[some], np.array(list(map(len, found))), np.concatenate([np.array(ids, np.uint32) for ids in found]))
            places = self.words.find(hashes)
        counts = self.counts[places]
        before = np.append(0, np.cumsum(counts))
        return self.ids[_ranges(self.starts[places], counts)], before[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array):
        """For slices of ``texts``, in order, all ids and the offset where each text's begin and end.

        No special tokens are added. A null text counts as empty.
        """
        for start, end in text_slices(texts, _SLICE_BYTES):
            data, offsets = text_buffer(texts[start:end])
            if len(data) > _SLICE_BYTES:
                # One long text, which white space can part anywhere.
                spaces = np.flatnonzero(data == ord(" "))
                cuts = np.searchsorted(spaces, np.arange(_SLICE_BYTES, len(data), _SLICE_BYTES))
                cuts = np.unique([0, *spaces[cuts[cuts < len(spaces)]], len(data)])
                ids = np.concatenate([self._encode(data[a:b], np.array([0, b - a]))[0] for a, b in zip(cuts[:-1], cuts[1:])])
                yield ids, np.array([0, len(ids)])
            else:
                yield self._encode(data, offsets) if len(data) else (np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(path)
