"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Both supported kinds of tokenizer split a text into words before merging and
never join what stands on two sides of a single space, nor a letter and the
punctuation after it.  So a text is cut there, and each distinct piece is
encoded once per Python worker.  A special token's name in a text becomes that
token, as in a plain call, so such names are never cut.
"""

from __future__ import annotations

import ctypes
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A single space with no white space on either side.
SPACE = re.compile(r"(?<=\S) (?=\S)")
# A space inside a longer run of white space, where cutting is not safe.
SPACE_RUN = r"[\s\x{1c}-\x{1f}\x{85}\pZ] ([\s\x{1c}-\x{1f}\x{85}\pZ]|$)"
# A letter and the ASCII punctuation after it.
WORD_END = r"(\pL)([!-/:-@\[-`{-~])"
# Marks where pieces are cut; a piece that holds it stays whole.
CUT = "\0"
# Parts remembered per worker, of about 40 bytes each.
MAX_PARTS = 800_000
# Parts to encode at once; the tokenizer's answers take far more memory than the ids.
PARTS_AT_ONCE = 20_000
# Bytes of text to encode at once: more bytes repeat more of their pieces.
SLICE_BYTES = 8_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def strings(array: pa.Array) -> list[str | None]:
    """The array as a list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


class _Known:
    """Ids of distinct strings, kept in a few flat arrays."""

    def __init__(self):
        self.strings = pa.array([], pa.string())
        self.begin = np.zeros(1, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def add(self, new: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.strings = pa.concat_arrays([self.strings, new])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.flat = np.concatenate([self.flat, ids])


def _gather(flat: np.ndarray, begin: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The listed runs of ``flat`` one after another, and where each begins.

    Run i is ``flat[begin[i]:begin[i + 1]]``.
    """
    size = begin[runs + 1] - begin[runs]
    starts = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(begin[runs] - starts[:-1], size)
    at += np.arange(len(at))
    return flat[at], starts


class Encoder:
    """Encodes texts; remembers the ids of the parts that their pieces have."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join(map(re.escape, [*names, CUT]))
        self.parts = _Known()

    def _cut(self, pieces: pa.Array) -> pa.ListArray:
        """Parts of each piece; one with a special name stays whole."""
        marked = pc.replace_substring_regex(pieces, WORD_END, rf"\1{CUT}\2")
        whole = pc.match_substring_regex(pieces, self.whole)
        cut = pc.split_pattern(marked, CUT)
        if pc.any(whole).as_py():
            cut = pa.array([[p.as_py()] if w.as_py() else c.as_py()
                            for p, w, c in zip(pieces, whole, cut, strict=True)], cut.type)
        return cut

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        """Places of distinct parts among the known ones; new ones are encoded."""
        if len(self.parts.strings) > MAX_PARTS:
            self.parts = _Known()
        found = pc.index_in(parts, value_set=self.parts.strings)
        new = parts.filter(found.is_null())
        numbers = found.fill_null(0).to_numpy().astype(np.int64)
        numbers[found.is_null().to_numpy(zero_copy_only=False)] = len(self.parts.strings) + np.arange(len(new))
        for at in range(0, len(new), PARTS_AT_ONCE):
            some = new.slice(at, PARTS_AT_ONCE)
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(strings(some), add_special_tokens=False)]
            self.parts.add(some, np.fromiter(map(len, ids), np.int64, len(ids)),
                           np.fromiter(chain.from_iterable(ids), np.uint32))
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each.

        Null and empty texts have no ids.
        """
        texts = texts.fill_null("")
        cut = pc.split_pattern(texts, " ")
        odd = pc.match_substring_regex(texts, SPACE_RUN)
        if pc.any(odd).as_py():
            cut = pa.array([SPACE.split(t.as_py()) if o.as_py() else c.as_py()
                            for t, o, c in zip(texts, odd, cut, strict=True)], cut.type)
        flat = cut.flatten().dictionary_encode()
        starts = np.asarray(cut.offsets)[:-1] - cut.offsets[0].as_py()
        # The first piece of a text has no space before it.
        first = flat.take(pa.array(starts)).dictionary_decode()
        numbers = np.array(flat.indices, np.int64)
        numbers[starts] = len(flat.dictionary) + np.arange(len(starts))
        parts = self._cut(pa.concat_arrays([pc.binary_join_element_wise("", flat.dictionary, " "), first]))
        distinct = parts.flatten().dictionary_encode()
        of = self._numbers(distinct.dictionary)[np.asarray(distinct.indices)]
        ids, begin = _gather(self.parts.flat, self.parts.begin, of)
        ids, begin = _gather(ids, begin[np.asarray(parts.offsets) - parts.offsets[0].as_py()], numbers)
        return ids, np.diff(begin[np.append(starts, len(numbers))])


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for this tokenizer definition."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free what encoders left in this Python worker.

    Spark hands workers on to other jobs, which need the memory for
    themselves.  Freed memory only returns to the system when it is asked for.
    """
    if _ENCODERS:
        _ENCODERS.clear()
        return_memory()


def return_memory() -> None:
    """Give freed memory of this process back to the system, where it can be."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, size: int = 4_000_000):
    """Cut an array of texts into runs of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size, "right")))
        yield texts.slice(begin, end - begin)
        begin = end
