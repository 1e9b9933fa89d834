"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

# A cache is emptied beyond this many words or characters, which bounds a worker's memory.
MAX_WORDS, MAX_CHARS = 700_000, 16_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file; `folder` defaults to the one TOKENIZER_DIR names.

    The driver reads it and sends the text along, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Up to here, a letter's kind and its lower case are the same in every version of Unicode.
_LATIN = "\u0250"


class _Words(dict):
    """Ids of words as bytes, each with the same characters before it.

    Few words are new to the tokenizer: a stop or comma after a letter is a piece of its own, and
    where the tokenizer ignores case, so does the cache. `lines` has the ids of words that follow
    a line end, if these differ. Words that are encoded together have `mark` between them, which is
    one token and no part of another.
    """

    def __init__(self, encode, before: str, mark: str, lines: _Words | None = None):
        super().__init__()
        self.encode, self.before, self.mark, self.lines, self.chars = encode, before, mark, lines, 0
        self.between = before if before == mark else mark + before if before else f" {mark} "
        self.mark_id = np.frombuffer(encode(mark), "<u4")[0]
        self.marks = {mark: encode(mark) for mark in ".,"}

    def __missing__(self, word: str) -> bytes | None:
        if self.before and (not word or word[0].isspace() or word[-1].isspace()):
            ids = None
        elif self.lines is not None and "\n" in word:
            head, tail = word.rsplit("\n", 1)
            ids, rest = self[head], self.lines[tail]
            ids = ids and rest and ids + rest
        elif self._ends_in_mark(word):
            ids = self[word[:-1]]
            ids = ids and ids + self.marks[word[-1]]
        elif self._plain(word) != word:
            ids = self[self._plain(word)]
        else:
            ids = self.encode(self.before + word)
        self.chars += len(word)
        self[word] = ids
        return ids

    def _ends_in_mark(self, word: str) -> bool:
        return word[-1:] in self.marks and word[-2:-1].isalpha() and word[-2] < _LATIN

    def _plain(self, word: str) -> str:
        """The word in lower case where that doesn't matter."""
        return word.lower() if not self.before and word and max(word) < _LATIN else word

    def learn(self, words: set[str]) -> None:
        """Encode new words in one call, which takes far less time than a call for each."""
        if self.lines is not None:
            parts = [w.split("\n") for w in words if "\n" in w]
            if parts:
                words = words.union(p[0] for p in parts)
                self.lines.learn({w for p in parts for w in p[1:]})
        new = [w for w in {self._plain(w[:-1] if self._ends_in_mark(w) else w) for w in words}
               if w not in self and self.mark not in w and w and not w[0].isspace() and not w[-1].isspace()]
        if len(new) < 2:
            return
        data = self.encode(self.before + self.between.join(new))
        ids = np.frombuffer(data, "<u4")
        ends = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
        if self.before == self.mark:
            # Here the separator is a part of what each word stands for.
            starts, ends = ends, [*ends[1:], len(data)]
        else:
            starts, ends = [0, *(end + 4 for end in ends)], [*ends, len(data)]
        if len(starts) == len(new):
            self.update(zip(new, [data[start:end] for start, end in zip(starts, ends)]))
            self.chars += sum(map(len, new))

    def all(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word."""
        found = list(map(self.get, words))
        # Some words are stored with no ids: these are looked up once more.
        if None in found:
            self.learn({w for w, ids in zip(words, found) if ids is None})
            found = [self[w] if ids is None else ids for w, ids in zip(words, found)]
        return found

    def trim(self) -> None:
        if len(self) > MAX_WORDS or self.chars > MAX_CHARS:
            self.clear()
            self.chars = 0
        if self.lines is not None:
            self.lines.trim()


class WordwiseEncoder:
    """The ids that a `tokenizers` file gives a whole text, from cached ids of its words.

    Both kinds of tokenizer split a text before they merge symbols, and no split piece
    crosses a blank that stands between two characters other than white space:

    - byte-level BPE begins a piece with that blank (`blank_joins`), so a text may be cut
      before it. Texts with white space next to a blank are encoded whole. A single line end
      between other characters is a piece of its own.
    - word-level BPE drops white space, so a text may be cut at every blank and line end.

    A text that names a special token is encoded whole, and gets that token's id.
    """

    def __init__(self, contents: str, blank_joins: bool):
        tokenizer = Tokenizer.from_str(contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._blank_joins = tokenizer, blank_joins
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._words = (_Words(self._encode, " ", "\n", _Words(self._encode, "\n", "\n")) if blank_joins
                       else _Words(self._encode, "", "|"))

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> np.ndarray:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        self._words.trim()
        if any(name in text for name in self._special):
            found = [self._encode(text)]
        elif not self._blank_joins:
            found = self._words.all(text.replace("\n", " ").split(" "))
        else:
            first, *rest = text.split(" ")
            found = self._words.all(rest)
            if None in found or rest and (not first or first[-1].isspace()):
                found = [self._encode(text)]
            else:
                found.insert(0, self._encode(first))
        return np.frombuffer(b"".join(found), "<u4")


@functools.lru_cache(maxsize=2)
def wordwise_encoder(contents: str, blank_joins: bool) -> WordwiseEncoder:
    """An encoder that a worker process keeps for its next tasks, with the words it knows."""
    return WordwiseEncoder(contents, blank_joins)
