"""Texts to token ids with the ``tokenizers`` library, each distinct word encoded once.

A byte-pair model works word by word, and most words of a corpus repeat.  For
tokenizers that lower-case the text, drop white space and cut it by
``WORD_PATTERN``, the model is asked once per distinct word and its answer is
remembered.  The shortcut holds for words of ASCII and Latin-1 characters;
other words, and texts that hold a special token, go through the library
whole, as do all texts when a tokenizer is of another kind.  The ids are the
same as those of ``encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: How these tokenizers cut a text: English contractions, runs of letters, single digits, runs of anything else.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN, SPACE = "a-zß-öø-ÿ", r"\x20\t-\r"
#: The same cut for lower-case text of printable ASCII and Latin-1 letters.
LATIN_WORDS = re.compile(rf"[{LATIN}]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^{SPACE}{LATIN}0-9]+")
LATIN_ONLY = re.compile(rf"[{SPACE}!-~{LATIN}À-ÖØ-Þ]*")


class WordIds(dict):
    """The ids of what stands between two spaces, as bytes.  Beyond ``limit`` entries all are forgotten, so memory stays bounded."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, limit: int):
        super().__init__()
        self.model, self.code, self.limit = tokenizer.model, dtype.char, limit
        self.bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        words = LATIN_WORDS.findall(piece)
        if len(words) > 1:
            ids = b"".join(map(self.__getitem__, words))
        else:
            as_bytes = piece if piece.isascii() else self.bytes_as_text.pre_tokenize_str(piece)[0][0]
            ids = array(self.code, [t.id for t in self.model.tokenize(as_bytes)]).tobytes()
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to arrays of ids; ``definition`` is the text of a tokenizer file."""

    def __init__(self, definition: str, limit: int = 200_000):
        about = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t["content"] for t in about["added_tokens"]]
        cut = (about["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        steps = [n["type"] for n in (about["normalizer"] or {}).get("normalizers", [])]
        self.by_word = (cut.get("pattern") == {"Regex": WORD_PATTERN} and steps == ["NFC", "Replace", "Lowercase"]
                        and not any(re.search(r"\s", t) for t in self.special))
        self.words = WordIds(self.tokenizer, self.dtype, limit)

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if not self.by_word or any(t in text for t in self.special):
            return np.frombuffer(self._whole(text), self.dtype)
        if LATIN_ONLY.fullmatch(text):
            return np.frombuffer(self._latin(text), self.dtype)
        # Words never reach across white space, so each piece between is a text of its own.
        pieces = re.split(f"[{SPACE}]+", text)
        return np.frombuffer(b"".join([self._latin(p) if LATIN_ONLY.fullmatch(p) else self._whole(p) for p in pieces]),
                             self.dtype)

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.lower().split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()
