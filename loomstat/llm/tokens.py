"""Token ids of texts, with words looked up instead of encoded again.

A byte-level BPE tokenizer splits a text into words before it merges anything, so a text's ids are
those of its words in a row.  Splitting by the same pattern and keeping each word's ids in a
dictionary gives the ids of the whole text for one look-up per word.  Texts that name one of the file's
added tokens, such as an end mark, are left to the tokenizer as a whole.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
ID_TYPE = np.dtype("<u4")

# The split pattern of byte-level vocabularies, spelled out for texts of Latin letters, ASCII
# digits, signs and blanks (which the standard library scans fast), and for any text.
_LATIN = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_SIGNS = r"!-/:-@\[-`{-~"
_BLANKS = r" \t\n\r\x0b\x0c"
_OTHER_TEXT = re.compile(rf"[^{_LATIN}0-9{_SIGNS}{_BLANKS}]")
_LATIN_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[{_SIGNS}]+"
                          r"|\s+(?!\S)|\s+")
_ANY_WORDS = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_TEXT = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _WordIds(dict):
    """Ids of each word as bytes, encoded when first asked for."""

    def __init__(self, model) -> None:
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(_BYTE_TEXT)
        ids = np.array([t.id for t in self._model.tokenize(letters)], dtype=ID_TYPE).tobytes()
        if len(word) <= 60:
            self[word] = ids
        return ids


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a `tokenizers` file.

    At most about `max_words` words are remembered.  A tokenizer of another kind encodes each text whole.
    """

    def __init__(self, path: str, max_words: int = 1_000_000) -> None:
        import regex
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words = _WordIds(self._tokenizer.model)
        self._max_words = max_words
        self._any_words = regex.compile(_ANY_WORDS)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        added = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self._added = re.compile("|".join(added)) if added else None
        self._by_word = (
            spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True))

    def encode_whole(self, text: str) -> bytes:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoded.ids, dtype=ID_TYPE).tobytes()

    def encode(self, text: str) -> bytes:
        if not self._by_word or (self._added and self._added.search(text)):
            return self.encode_whole(text)
        if len(self._words) > self._max_words:
            self._words.clear()
        pattern = self._any_words if _OTHER_TEXT.search(text) else _LATIN_WORDS
        return b"".join(map(self._words.__getitem__, pattern.findall(text)))


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """One encoder per tokenizer file and Python worker, so its words outlive a task."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]
