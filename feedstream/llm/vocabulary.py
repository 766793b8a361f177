"""A tokenizer file with byte-pair merges and word ends: how it cuts a text into
words, and its pieces, merges and special tokens.

White space always ends a word, so a text is cut at spaces first and each distinct
stretch between them is normalised and cut only once.
"""

from __future__ import annotations

import json
import os
import re

from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(name: str = WORD_BPE) -> str:
    """The path of a file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """The contents of a tokenizer file, given as text."""

    def __init__(self, source: str):
        model = json.loads(source)["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokenizer = Tokenizer.from_str(source)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.ids = {**self.ids, **self.special}
        self._normalise, self._cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        # Most stretches are plain letters, which this file only puts in lower case.
        self._lowers_letters = self._plain("Letters") == ["letters"]

    @staticmethod
    def stretches(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def words(self, stretch: str) -> list[str | int]:
        """The words of a stretch, and the ids of special tokens among them."""
        if self._lowers_letters and stretch.isascii() and stretch.isalpha():
            return [stretch.lower()]
        out, at = [], 0
        for found in self._special.finditer(stretch):
            out += self._plain(stretch[at : found.start()])
            out.append(self.special[found[0]])
            at = found.end()
        return out + self._plain(stretch[at:])

    def _plain(self, text: str) -> list[str]:
        return [word for word, _ in self._cut(self._normalise(text))] if text else []
