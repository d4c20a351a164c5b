"""Token ids of whole texts by a saved tokenizer, encoding every distinct word once.

A tokenizer that splits at white space before anything else gives a text the ids
of its words in order.  Words repeat far more often than they are new, which
makes the look-up several times faster than encoding the running text.  New
words are taken apart into letters and the punctuation after them, so that each
of these is encoded once in a batch.  Other tokenizers, such as those whose
tokens begin with a blank, encode the texts themselves.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creditlab.llm.words import split_words

WORD_VOCABULARY = "word_bpe_49k.json"
#: Latin letters, which a lower-case vocabulary keeps apart from the punctuation after them.
LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+"
PUNCTUATION = ".,;:!?|%&*$#()"
TOKEN_ID = attrgetter("id")
#: Its words show whether a tokenizer encodes each by itself, whatever its case and the punctuation after it.
PROBE = "One two,\tTHREE.\n  Vierß; été! (five) the"


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def read_tokenizer(path: str | None) -> str:
    """The tokenizer's definition, to be sent to the tasks: they need no local copy of the file."""
    return Path(path or default_tokenizer()).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, int]:
    """Characters that stand for the bytes of a word in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes, in order, for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + n for n, b in enumerate(hidden)}


def _strings(array: pa.Array) -> list[str]:
    """The strings of an array without nulls; much faster than ``to_pylist`` for many short ones."""
    return array.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes batches of texts; remembers at most ``most_words`` distinct words."""

    def __init__(self, definition: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.most_words, self.letters = most_words, _byte_letters()
        self._forget()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self._learn(pa.array(PROBE.split()))
        self.by_word = ids(PROBE) == self.ids.tolist()
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.starts, self.counts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _part(self, part: str, letters: bool) -> list[int]:
        """Ids of lower-case Latin letters, straight from the vocabulary's merges, or of anything else."""
        if not letters:
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        visible = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return list(map(TOKEN_ID, self.tokenizer.model.tokenize(visible)))

    def _learn(self, words: pa.Array) -> None:
        plain = pc.match_substring_regex(words, f"^{LETTERS}[{PUNCTUATION}]*$")
        rest = pc.if_else(plain, pc.replace_substring_regex(words, f"^{LETTERS}", ""), "")
        head = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, PUNCTUATION)), words)
        parts = pa.concat_arrays([head, rest]).dictionary_encode()
        letters = pc.match_substring_regex(parts.dictionary, f"^{LETTERS}$").to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._part, _strings(parts.dictionary), letters))
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
        order = parts.indices.to_numpy().reshape(2, -1).T.ravel()  # every word's letters, then its punctuation
        counts = sizes[order]
        place = np.repeat((np.cumsum(sizes) - sizes)[order] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        self.slots.update(zip(_strings(words), range(len(self.starts), len(self.starts) + len(words))))
        counts = counts.reshape(-1, 2).sum(1, dtype=np.int32)
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(counts) - counts).astype(np.int32)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids[place]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and where each text's ids start (one offset more than texts)."""
        if not self.by_word:
            found = [np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, np.uint32) for text in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)], dtype=np.int64)
        words, offsets = split_words(texts)
        coded = words.dictionary_encode()
        distinct = _strings(coded.dictionary)
        slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int32, len(distinct))
        new = np.flatnonzero(slots < 0)
        if self.slots and len(self.slots) + len(new) > self.most_words:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            slots[new] = np.arange(len(self.starts), len(self.starts) + len(new))
            self._learn(coded.dictionary.take(pa.array(new)))
        slot = slots[coded.indices.to_numpy()]
        counts = self.counts[slot]
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int32)])
        place = np.repeat(self.starts[slot] - ends[:-1], counts)
        place += np.arange(ends[-1], dtype=np.int32)
        return self.ids[place], ends[offsets].astype(np.int64)


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(definition)
