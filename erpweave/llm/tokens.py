"""Token ids of whole texts, with the words that a worker has already seen kept in memory."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from functools import cache

from tokenizers import Tokenizer

#: Words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000

_lone_space = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordwiseEncoder:
    """Encodes texts word by word, with the same ids as encoding each text whole.

    Both kinds of tokenizer files used here first cut a text into words and then encode each
    word by itself, so a word's ids can be remembered. ``keeps_spaces`` says that white space has
    ids too (byte-level tokenizers): there a word takes the space before it along.
    Strings that look like special tokens are ordinary text.

    Both also take a run of letters as one piece, and the marks after it as another. So a new word
    of Latin letters goes straight to the tokenizer's model, in the form ``letters`` gives it.
    That form is remembered too, after a space, for the same letters with other marks or capitals.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = keeps_spaces
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.letters = self._letter_forms()
        self.plain_word = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,;:!?)#$%&*|]{{0,3}})").fullmatch
        self.marks: dict[str, bytes] = {}
        self.id_bytes = [_packed([i]) for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.line_break = len(self._encode(["\n"])[0]) if keeps_spaces else 0

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [_packed(e.ids) for e in found]

    def _letter_forms(self) -> dict[int, str]:
        """What the tokenizer makes of each Latin letter before its model sees it."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        forms = {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            pieces = cutter.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter)
            if len(pieces) == 1:  # not so for a letter whose lower case is two characters
                forms[ord(letter)] = pieces[0][0]
        return forms

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words that stand after a space, or after a line break that they begin with."""
        space = "\u0120" if self.keeps_spaces else ""  # how byte-level models write a space
        known, id_bytes, tokenize, others = self.known, self.id_bytes, self.model.tokenize, []
        for word in words:
            plain = self.plain_word(word)
            if plain is None:
                others.append(word)
                continue
            stem, marks = plain.groups()
            form = space + stem.translate(self.letters)
            ids = known.get(" " + form)
            if ids is None:
                ids = known[" " + form] = b"".join([id_bytes[t.id] for t in tokenize(form)])
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self._encode([marks])[0]
                ids += self.marks[marks]
            known[word] = ids
        pieces = [w if w[:1] == "\n" or not self.keeps_spaces else " " + w for w in others]
        known.update(zip(others, self._encode(pieces)))

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.keeps_spaces:
            # white space other than these two stays within a word, where the tokenizer drops it
            words = text.replace("\n", " ").split(" ")
            return self._joined(words)
        if len(" ".join(text.split())) != len(text):  # spaces that touch, or stand at an end
            first, *rest = _lone_space.split(text)
            return self._encode([first])[0] + self._joined(rest)
        # each word stands after one space or line break; the text's first word after an added one
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        return self._joined(words)[self.line_break:]

    def _joined(self, words: list[str]) -> bytes:
        new = set(words).difference(self.known)
        if len(self.known) + 2 * len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def encoder(path: str, keeps_spaces: bool) -> WordwiseEncoder:
    """This worker's encoder for a tokenizer file, kept from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordwiseEncoder(path, keeps_spaces)
