"""Encoding many texts with a BPE tokenizer by encoding each distinct word once.

The pre-tokenizers of both vocabularies always start a new piece at white
space that follows other text, and at a comma or full stop that follows a letter
or digit.  A text cut there can be encoded part by part with the same ids as the
whole, and natural text repeats its parts, so each part goes through the
tokenizer once and its ids are looked up afterwards.
"""

from __future__ import annotations

import ctypes
import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
_ENCODERS: dict[str, "WordEncoder"] = {}
#: White space next to white space: such runs must stay in one part.
_SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][ \n]"
#: Letters and digits that stay so in lower case (İ ends in an accent then), in any Unicode version.
_LETTER = "0-9A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ"
#: A comma or full stop that may belong to the piece before it.
_GLUED = f"(^|[^{_LETTER}])[,.]"
_CUT = re.compile(rf"(?<=\S)(?=[ \n])|(?<=[{_LETTER}])(?=[,.])")


def encoder(path: str) -> "WordEncoder":
    """The process-wide encoder of a tokenizer file (Python workers are reused between tasks)."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on after a task, beside others."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def slices(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int | None = None):
    """(first row, row count) of consecutive runs of rows holding about ``max_bytes`` of text."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    at, done = 0, 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
        end = min(end, at + (max_rows or end))
        yield at, end - at
        at, done = end, int(sizes[end - 1])
    give_back_memory()


class WordEncoder:
    """Ids of texts as one flat array, from a growing table of the parts seen so far."""

    def __init__(self, path: str, max_parts: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.max_parts = max_parts
        self.known: dict[str, int] = {}
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0
        self.first, self.size = np.empty(1 << 18, np.int64), np.empty(1 << 18, np.int64)
        self.ends = np.empty(1 << 18, bool)

    def _learn(self, parts: list[str]) -> np.ndarray:
        """Add the ids of new parts to the table; returns where each part is in it."""
        alone = np.full(len(parts), not self.special)
        if self.special:
            text = "\n".join(parts)
            found = [s for s in self.special if s in text]  # hardly ever any
            if found:
                alone = np.array([any(s in p for s in found) for p in parts])
        order = np.argsort(~alone, kind="stable")
        if alone.any():
            parts = [parts[i] for i in order.tolist()]
        own = parts[:np.count_nonzero(alone)]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(own, add_special_tokens=False)]
        sizes, flats = [len(x) for x in found], found
        if len(own) < len(parts):
            # One special token separates parts that are encoded together.
            mark, mark_id = next(iter(self.special.items()))
            groups = [mark.join(parts[at:at + 50]) + mark for at in range(len(own), len(parts), 50)]
            # The library's results are large; few exist at a time.
            ids = np.concatenate([
                np.array(x.ids, np.uint32) for i in range(0, len(groups), 100)
                for x in self.tokenizer.encode_batch_fast(groups[i:i + 100], add_special_tokens=False)])
            at = np.flatnonzero(ids == mark_id)
            sizes, flats = [*sizes, *(np.diff(at, prepend=-1) - 1)], [*flats, np.delete(ids, at)]
        sizes, flat = np.array(sizes, np.int64), np.concatenate(flats)
        n, m = len(self.known), self.used
        place = np.empty(len(parts), np.int64)
        place[order] = np.arange(n, n + len(parts))
        while n + len(parts) > len(self.first):
            self.first, self.size, self.ends = (np.concatenate([x, np.empty_like(x)])
                                                for x in (self.first, self.size, self.ends))
        while m + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[m:m + len(flat)] = flat
        self.first[n:n + len(parts)] = m + np.cumsum(sizes) - sizes
        self.size[n:n + len(parts)] = sizes
        self.ends[n:n + len(parts)] = [p[-1:] in ".!?。！？" for p in parts]
        if n < self.max_parts:  # what came first is frequent and stays; the next new parts replace the rest
            self.known.update(zip(parts, range(n, n + len(parts))))
            self.used = m + len(flat)
        return place

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts (null: empty), each followed by ``end_id``.

        Returns the ids of all texts, the offset of each text in them (one
        more than there are texts), and the offsets at which sentences end.
        """
        texts = pc.fill_null(texts, "")
        mark = next(m for m in map(chr, range(0xE000, 0xF8FF))
                    if not pc.any(pc.match_substring(texts, m)).as_py())
        runs = np.asarray(pc.match_substring_regex(texts, _SPACE_RUN))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", mark + " "), "\n", mark + "\n")
        finer = pc.replace_substring(pc.replace_substring(marked, ",", mark + ","), ".", mark + ".")
        marked = pc.if_else(pc.match_substring_regex(texts, _GLUED), marked, finer)
        if runs.any():
            cut = pa.array([_CUT.sub(mark, t) for t in texts.filter(pa.array(runs)).to_pylist()], texts.type)
            marked = pc.replace_with_mask(marked, pa.array(runs), cut)
        lists = pc.split_pattern(marked, mark)
        coded = lists.flatten().dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        slot = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        new = np.flatnonzero(slot < 0)
        if new.size:
            slot[new] = self._learn([parts[i] for i in new.tolist()])
        slot = slot[np.asarray(coded.indices)]

        first, sizes, sentence_end = self.first[slot], self.size[slot], self.ends[slot]
        offsets = np.asarray(lists.offsets, dtype=np.int64)
        part_ends = np.concatenate([[0], np.cumsum(sizes)])
        n_texts = len(texts)
        bounds = part_ends[offsets - offsets[0]] + np.arange(n_texts + 1)  # one end id after each text
        out = np.full(int(bounds[-1]), end_id, np.uint32)
        text_of = np.repeat(np.arange(n_texts), np.diff(offsets))
        to = part_ends[:-1] + text_of
        flat = np.ones(len(out), bool)
        flat[bounds[1:] - 1] = False
        out[flat] = self.ids[np.repeat(first - part_ends[:-1], sizes) + np.arange(part_ends[-1])]
        return out, bounds, (to + sizes)[sentence_end]
