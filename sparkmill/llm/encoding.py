"""Encoding whole texts with a ready-made tokenizer, one distinct word at a time.

The byte-pair tokenizers served here never join bytes across the start of white
space, nor across a letter and a following sentence mark. A text is cut there,
words are told apart by 64-bit hashes of their bytes, and each distinct word is
encoded once per Python worker; the ids of a text are then looked up.
"""

from __future__ import annotations

import json
import os
import sys
import types

import numpy as np
from tokenizers import Tokenizer

from sparkmill.llm.texts import SEPARATOR, byte_run_hashes

# The word table of a worker is emptied when it has grown to so many entries.
MOST_WORDS = 1_000_000

# New words are encoded in texts of so many, and so many texts at a time.
WORDS_PER_TEXT, TEXTS_AT_ONCE = 100, 50

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in ".,;:!?"]] = True

# White space beyond ASCII, as UTF-8: tokenizers take a run of it and of plain spaces together.
_WIDE_SPACES = [chr(c).encode() for c in
                (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names.

    It is read where this is called and sent to the tasks, so executors need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin, each with the white space before it; every text that isn't empty begins one."""
    space = SEPARATOR[data]
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = (space[1:] & ~space[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    at = np.flatnonzero(begins)
    wide = at[data[at - 1] >= 0x80]
    for mark in _WIDE_SPACES:
        if len(wide):
            same = wide >= len(mark)
            for j, byte in enumerate(reversed(mark)):
                same &= data[np.maximum(wide - 1 - j, 0)] == byte
            begins[wide[same]] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def word_mark(definition: str) -> tuple[str, int] | None:
    """A special token that can stand between words without changing their ids: (text, id).

    Tokenizers cut a text at special tokens before anything else. The mark's first
    character occurs once in it, so it is also found right after a part of itself.
    """
    for token in json.loads(definition).get("added_tokens") or []:
        text = token["content"]
        if token["special"] and text.count(text[0]) == 1 and not any(
                token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            return text, token["id"]
    return None


class WordEncoder:
    """Encodes slices of texts; ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = word_mark(definition)
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)   # of the known words, sorted
        self.position = np.zeros(0, np.int64)  # their places in heads
        self.heads = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each)."""
        if self.mark is None or len(words) == 1:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return (np.fromiter((i for ids in found for i in ids), np.uint32),
                    np.fromiter(map(len, found), np.int64, len(found)))
        text, mark = self.mark
        groups = [words[i:i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        encoded = self.tokenizer.encode_batch_fast([text.join(g) + text for g in groups], add_special_tokens=False)
        all_ids, all_sizes = [], []
        for group, e in zip(groups, encoded):
            ids = np.array(e.ids, np.uint32)
            marks = np.flatnonzero(ids == mark)
            if len(marks) == len(group):
                all_ids.append(np.delete(ids, marks))
                all_sizes.append(np.diff(marks, prepend=-1) - 1)
            else:  # a word holds the mark itself
                for word in group:
                    ids, sizes = self._encode_words([word])
                    all_ids.append(ids)
                    all_sizes.append(sizes)
        return np.concatenate(all_ids), np.concatenate(all_sizes)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        step = WORDS_PER_TEXT * TEXTS_AT_ONCE
        found = [self._encode_words(words[i:i + step]) for i in range(0, len(words), step)]
        sizes = np.concatenate([sizes for _, sizes in found])
        place = len(self.heads) - 1 + np.arange(len(words))
        self.heads = np.concatenate([self.heads, self.heads[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in found]])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.position = np.insert(self.position, at, place)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, index of each text's first id with the total at the end)."""
        starts = word_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.hashes) > MOST_WORDS:
            self._clear()
        own, first, which = np.unique(byte_run_hashes(data, starts), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, own), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != own) if len(self.hashes) else np.arange(len(own))
        if len(new):
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(own[new], [raw[a:b].decode("utf-8", "replace")
                                   for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        word = self.position[np.searchsorted(self.hashes, own)][which]
        sizes = self.heads[word + 1] - self.heads[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.heads[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets)]


def worker_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder, kept between its tasks so that words stay known."""
    kept = sys.modules.setdefault("_sparkmill_encoders", types.ModuleType("_sparkmill_encoders")).__dict__
    if definition not in kept:
        kept[definition] = WordEncoder(definition)
    return kept[definition]


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text of an encoded list."""
    return np.insert(ids, first[1:], np.uint32(end_id)), first + np.arange(len(first))
