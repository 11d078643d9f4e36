"""Word splitting and cached tokenisation used by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Tokenising word by word and remembering the
answers is several times faster than handing whole texts to the tokenizer, and
gives the same ids, because these vocabularies never merge across such a gap.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Characters that str.split() takes for white space and WORD does not.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Remembered words per Python worker, about 100 MB a generation.
MAX_REMEMBERED = 500_000


def split_words(text: str | None) -> list[str]:
    """All words of a text, in order; none for a null text."""
    if not text:
        return []
    return WORD.findall(text) if OTHER_SPACE.search(text) else text.split()


class ByteLevelEncoder:
    """Whole texts to ids with a byte-level BPE file of the tokenizers library (at most 65,536 ids)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Tokens that the vocabulary finds in a text before anything else; texts that hold one are encoded whole.
        self.special = re.compile("|".join(special) or "(?!)")
        n_ids = self.tokenizer.get_vocab_size()
        if n_ids > 1 << 16:
            raise ValueError(f"{path}: ids beyond 65,535 do not fit the 16-bit id arrays")
        #: By id: whether the token begins with a space, which this vocabulary writes as U+0120.
        self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(n_ids)])
        tokens = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(n_ids)]
        #: By id: whether the token holds only part of a character, as rare characters are spelt by bytes.
        self.partial = np.array(["\ufffd" in t for t in tokens])
        #: By id: whether the token is made of visible marks alone, without a letter or digit.
        self.marks_only = np.array([not t.isspace() and not any(map(str.isalnum, t)) for t in tokens]) & ~self.partial
        #: Ids, as 16-bit bytes, of words that follow a space (none: encode the whole text); the older generation goes when the newer is full.
        self.recent: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.marks = {mark: self._ids(mark).tobytes() for mark in ".,"}

    def _ids(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, dtype="<u2")
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.asarray(encoding.ids, dtype="<u2")

    def _learn(self, words: set[str]) -> None:
        """Make all words known; unseen ones are encoded in one go and cut where a token opens a word."""
        if len(self.recent) + len(words) > MAX_REMEMBERED:
            self.older, self.recent = self.recent, {}
        recent, stems, unknown = self.recent, {}, set()
        for word in words:
            if word in recent:
                continue
            if word in self.older:
                recent[word] = self.older[word]
            elif not word or word[0].isspace() or word[-1].isspace() or self.special.search(word):
                recent[word] = None
            else:
                stem = word[:-1]
                # A full stop or comma is never merged with the letters before it.
                if word[-1] in self.marks and stem.isalpha() and max(stem) < "\u0250":
                    stems[word], word = stem, stem
                if word not in recent:
                    unknown.add(word)
        if unknown:
            new = list(unknown)
            ids = self._ids(" " + " ".join(new))
            cuts = np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * 2
            if len(cuts) != len(new) + 1:
                raise ValueError("the vocabulary merges across words, so ids cannot be remembered by word")
            data, cuts = ids.tobytes(), cuts.tolist()
            recent.update(zip(new, map(data.__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))
        for word, stem in stems.items():
            recent[word] = recent[stem] + self.marks[word[-1]]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, equal to the tokenizer's own; none for a null or empty text."""
        pieces = [(text or "").split(" ") for text in texts]
        self._learn(set().union(*(p[1:] for p in pieces)))
        known = self.recent.__getitem__
        out = []
        for text, (first, *rest) in zip(texts, pieces, strict=True):
            try:
                if first[-1:].isspace() or self.special.search(first):
                    raise TypeError
                out.append(np.frombuffer(self._ids(first).tobytes() + b"".join(map(known, rest)), dtype="<u2"))
            except TypeError:  # white space beside a space, or a special token: ids may depend on what is around
                out.append(self._ids(text))
        return out


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per Python worker, so that its memory of words lasts over tasks."""
    return ByteLevelEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
