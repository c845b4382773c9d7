"""Token ids of whole texts, encoded once per distinct word and worker.

A tokenizer's splitting rules never join characters across the start of a
white-space run, so a text's ids are the ids of its words (each with the white
space before it) put one after another. Words repeat, so every worker process
keeps the ids of the words it has met and encodes only new ones.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

END_ID = 2
"""The id that ends every document."""

WORD_CACHE_SIZE = 800_000
"""Words whose ids a worker process keeps.

When it is full, further words are kept for a few texts only. After as many of
those, the kept words are dropped too, as the texts have changed.
"""

BATCH_CHARS = 1 << 20
"""Texts of about so many characters are encoded together, with one look-up for each of their distinct words."""

_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
"""Latin letters that no rule joins with the punctuation behind them."""

# White space as tokenizers define it: the four separators U+001C to U+001F are ordinary characters.
_WIDE_SPACES = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
_SPACES = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_SIGNS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))

_PLAIN = re.compile(f" ?[{_LETTERS}]+")

# By two neighbouring bytes of UTF-8 text: whether they end with such a letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
for _letter in re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x250)))):
    *_first, _last = _letter.encode()
    _ENDS_LETTER[_first or slice(None), _last] = True

# Stands between words that are encoded together; it has an id of its own.
_MARK = "!"

_END = END_ID.to_bytes(4, "little")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of all ``texts`` in one array, and the number of words before each text and after the last.

    A word starts with a text, with white space, or with punctuation behind a
    letter. Words are slices of the texts' own memory; nothing is copied.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2].slice(ends[0], ends[-1] - ends[0])
    ends = ends - ends[0]
    data = np.frombuffer(buffer, np.uint8)
    space = _SPACES[data]
    for wide in _WIDE_SPACES.finditer(buffer):
        space[wide.start():wide.end()] = True
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] > space[:-1]
    signs = np.flatnonzero(_SIGNS[data[2:]]) + 2
    cut[signs[_ENDS_LETTER[data[signs - 2], data[signs - 1]]]] = True
    cut[ends] = True
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), buffer)
    return words, np.searchsorted(starts, ends)


def _batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    some, chars = [], 0
    for text in texts:
        some.append(text or "")
        chars += len(some[-1])
        if chars >= BATCH_CHARS:
            yield some
            some, chars = [], 0
    if some:
        yield some


class TextEncoder:
    """Encodes texts by a map from words to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.known: dict[str, bytes] = {}
        self.turned_away = 0
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Words of letters only are never split or rewritten but for their case, so they need no patterns.
        self.plain = Tokenizer.from_file(path)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Punctuation("isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.lowers = self.plain.normalizer is not None
        if self.lowers:
            self.plain.normalizer = normalizers.Lowercase()
        [self.mark] = self._plain_ids([_MARK])

    def _plain_ids(self, words: list[str]) -> list[int]:
        """Ids of words encoded as one text, which takes half the time of a text for each, with a mark between them."""
        text = _MARK.join(words)
        [found] = self.plain.encode_batch_fast([text.replace(" ", "") if self.lowers else text], add_special_tokens=False)
        return found.ids

    def _learn(self, words: set[str]) -> None:
        plain = list(filter(_PLAIN.fullmatch, words))
        if plain:
            ids = np.array(self._plain_ids(plain), "<u4")
            marks = (np.flatnonzero(ids == self.mark) * 4).tolist()
            data = ids.tobytes()
            for word, start, end in zip(plain, [-4, *marks], [*marks, len(data)], strict=True):
                self.known[word] = data[start + 4:end]
        others = list(words.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            ids = found.ids
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def documents(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Of each text (null: empty) the ids and the end id, four bytes each."""
        for some in _batches(texts):
            words, bounds = split_words(pa.array(some, pa.large_string()))
            coded = words.dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = pa.array(self._word_ids(distinct), pa.large_binary()).take(coded.indices)
            ends = np.frombuffer(ids.buffers()[1], np.int64)[bounds].tolist()
            data = memoryview(ids.buffers()[2])
            for start, end in pairwise(ends):
                yield b"".join((data[start:end], _END))

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words; new ones are encoded, and kept if there is room."""
        found = list(map(self.known.get, words))
        new = {word for word, ids in zip(words, found) if ids is None}
        if not new:
            return found
        passing = len(self.known) + len(new) > WORD_CACHE_SIZE
        if passing and self.turned_away + len(new) > WORD_CACHE_SIZE:
            self.known.clear()
            new, passing, self.turned_away = set(words), False, 0
        for some in batched(new, 4096):  # encoding takes much memory for each word
            self._learn(set(some))
        found = [self.known[word] if ids is None else ids for word, ids in zip(words, found)]
        if passing:
            self.turned_away += len(new)
            for word in new:
                del self.known[word]
        return found


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
