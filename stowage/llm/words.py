"""Cutting texts into the pieces that a byte-pair tokenizer merges on their own."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable

from tokenizers import Tokenizer

KEPT = 300_000
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LATIN_END = "\u0250"
# Bytes that are printable in Latin-1 stand for themselves, the others for the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}
SEPARATORS = re.compile("[\x1c-\x1f]")


def white_space_words(text: str) -> list[str]:
    """The parts of ``text`` between Unicode white space."""
    if SEPARATORS.search(text):  # str.split() also splits at these four, which are not white space
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


def _as_bytes(text: str) -> str:
    """The text's UTF-8 bytes, each as the character that byte-level tokenizers write for it."""
    return text.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)


class Pieces:
    """What a tokenizer's normalizer and pre-tokenizer make of a word.

    ``definition`` is the text of a tokenizer file in JSON. The pre-tokenizer has to
    drop white space, so that the words of a text can be looked at one by one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        if self._cut("a b") != ["a", "b"]:
            raise ValueError("the tokenizer keeps white space, so its words depend on each other")
        # If letters only lose their case, part from punctuation and stand for their bytes, plain words need no
        # call to the library for this.
        self.plain = self._cut("aBÉz.,") == [_as_bytes("abéz"), ".,"]

    def _cut(self, word: str) -> list[str]:
        return [piece for piece, _ in self.split(self.normalize(word))]

    def of(self, word: str, piece: Callable[[str], object], special: Callable[[int], object]) -> Iterable:
        """``piece`` of each piece and ``special`` of the id of each special string in ``word``, in order."""
        letters = word.rstrip(".,")
        if self.plain and letters.isalpha() and max(letters) < LATIN_END:
            lower = unicodedata.normalize("NFC", letters).lower()
            if lower.isalpha():  # one letter becomes a letter and a mark
                first = piece(lower if lower.isascii() else _as_bytes(lower))
                return [first, piece(word[len(letters) :])] if len(letters) < len(word) else [first]
        found, start = [], 0
        for match in self.special_pattern.finditer(word):
            found += map(piece, self._cut(word[start : match.start()]))
            found.append(special(self.special[match[0]]))
            start = match.end()
        return found + list(map(piece, self._cut(word[start:])))


class Kept(dict):
    """Values of a function, kept for at most ``most`` arguments at a time."""

    def __init__(self, function: Callable, most: int = KEPT):
        self.function, self.most = function, most

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


_in_worker: dict[tuple, object] = {}


def kept_in_worker(make: Callable, *arguments) -> object:
    """``make(*arguments)``, kept in this worker process from task to task until another operator keeps something.

    Workers outlive the jobs of one operator. Without this, each of them would go on
    holding the words of all operators that ever ran in it.
    """
    key = (make, *arguments)
    if key not in _in_worker:
        _in_worker.clear()
        _in_worker[key] = make(*arguments)
    return _in_worker[key]


def read_definition(path: str) -> str:
    """The text of a tokenizer file (a few megabytes), to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
