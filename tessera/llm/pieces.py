"""Token ids of whole texts with a saved `tokenizers` file, encoding every distinct piece once.

In the byte-level and word-end BPE files served here no token runs from a
visible character into white space, so a text cut in front of its white space
gives the same ids piece by piece. Each Python worker keeps the ids of the
pieces it has met, and only new pieces reach the tokenizer. A piece that is one
plain word goes straight to the tokenizer's BPE model, which saves the splitting
step. Texts of common characters are split into words right away, by the same rule
as the tokenizer's own, so a word is new only once and not again with each mark that
follows it. Texts with unusual white space are encoded in one go, because splitting
rules differ on which of those characters count as white space.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
UNUSUAL_SPACE = re.compile(
    "[\x0b\x0c\x1c-\x1f\x85  ᠎ -‏ -  -⁤　﻿]")
SPACES = " \t\n\r"
SENTENCE_MARKS = ".,;:!?"
LAST_SIMPLE_LETTER = "\u017f"  # up to here composed letters and lower case are the same for all libraries
CACHE_PIECES = 300_000
LONGEST_KEPT = 64

# How word-end vocabularies split lower-case text, and the same rule for texts without uncommon characters.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS, NUMBERS = "a-zªµºß-öø-\u017f", "0-9²³¹¼½¾"
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
# Byte-level vocabularies keep capitals and white space; the last space before a word belongs to it.
CASED = "A-ZÀ-ÖØ-Þ" + LETTERS
SPACED_WORD = re.compile(f" ?[{CASED}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{NUMBERS}]+| ?[^{SPACES}{CASED}{NUMBERS}]+|"
                         f"[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Dashes, curly quotes and the like are common; the lower case of U+0130 holds a combining mark.
UNCOMMON = re.compile("[^\t\n\r -~\xa1-\xac\xae-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e\u20ac]")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class WordIds(dict):
    """Maps words, as the tokenizer splits and spells them, to their ids from its BPE model."""

    def __init__(self, model):
        super().__init__()
        self.model = model
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            spelled = word.replace(" ", self.letters[32])
        else:
            spelled = word.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


class PieceEncoder(dict):
    """Maps pieces of text to their ids, as unsigned 32-bit integers in a bytes object."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer.to_str())
        # a vocabulary without a normalizer keeps case and the space in front of a word
        self.keeps_space = settings["normalizer"] is None
        splitter = settings["pre_tokenizer"] or {}
        self.word_rule = None
        if self.keeps_space:
            if splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]:
                self.word_rule = SPACED_WORD
        elif any(step.get("pattern") == {"Regex": WORD_RULE} for step in splitter.get("pretokenizers", [])):
            self.word_rule = WORD
        self.words = WordIds(self.tokenizer.model)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        """Ids of a new piece; one word with sentence marks behind it needs only the word's ids."""
        core = piece.rstrip(SENTENCE_MARKS)
        word = core.removeprefix(" ") if self.keeps_space else core.lstrip(SPACES)
        # the lower case of a letter may hold a combining mark, at which the tokenizer splits
        if word.isalpha() and (self.keeps_space or max(word) <= LAST_SIMPLE_LETTER and word.lower().isalpha()):
            if not self.keeps_space:
                core = word.lower()
            ids = self.words[core]
            if marks := piece[len(piece.rstrip(SENTENCE_MARKS)):]:
                ids += self[marks]
        else:
            ids = self.whole(piece)
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self.words) + len(self) > 2 * CACHE_PIECES:
            self.words.clear()
            self.clear()
        if self.word_rule and not UNCOMMON.search(text):
            words = self.word_rule.findall(text if self.keeps_space else text.lower())
            return b"".join(map(self.words.__getitem__, words))
        if UNUSUAL_SPACE.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder, with its known pieces, per Python worker and file."""
    return PieceEncoder(tokenizer_file)
