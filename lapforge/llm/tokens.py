"""Fast encoding of whole texts with a tokenizers vocabulary.

A byte-pair vocabulary never merges across the space between two words, so a
word always has the same ids. Each task keeps the ids of the words it has met
and runs the tokenizer on new words only. The ids equal those of encoding the
whole text at once; texts with unusual white space are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
MARKS = ".,;:!?|*#$%&"  # a run of these after a word is a piece of its own
# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
WRITTEN = dict(zip([b for b in range(256) if b not in VISIBLE], range(256, 512)))
SPACE = chr(WRITTEN[32])


class WordIds(dict[str, bytes]):
    """Ids of words, worked out when a word is first met. A word after a line break starts with it."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        # texts with what may be the start of a special token are encoded whole
        self.special = {t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self._tokenize, self._normalizer = self.tokenizer.model.tokenize, self.tokenizer.normalizer
        self._line = self.whole("\n")
        self.lead = " " if self._line else ""  # the white space before a word that the vocabulary keeps
        self._marks: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer itself."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID).tobytes()

    def _merged(self, piece: str) -> bytes:
        """Ids of letters, with a space before them or not, by the vocabulary's merges alone."""
        if self._normalizer:
            normal = self._normalizer.normalize_str(piece)
            if not normal.isalpha():  # lower-casing may part a letter from its mark
                return self.whole(piece)
            piece = normal
        # of letters and a space, the space alone is written otherwise
        written = piece.replace(" ", SPACE) if piece.isascii() else piece.encode().decode("latin-1").translate(WRITTEN)
        return array("I", [t.id for t in self._tokenize(written)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        letters, first = word.rstrip(MARKS), word[0] == "\n"
        if not (letters[1:] if first else letters).isalpha():
            ids = self.whole(word if first else self.lead + word)
        elif len(letters) < len(word):
            marks = word[len(letters) :]
            if marks not in self._marks:
                self._marks[marks] = self.whole(marks)
            ids = self[letters] + self._marks[marks]
        else:
            ids = self._line + self._merged(word[1:]) if first else self._merged(self.lead + word)
        self[word] = ids
        return ids


class TextEncoder:
    """Turns texts into little-endian unsigned 32-bit ids.

    ``remember`` bounds the number of words kept between texts, at about 200
    bytes each; it limits memory only and never changes an id.
    """

    def __init__(self, vocabulary: str, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._ids, self._remember = WordIds(vocabulary), remember

    @property
    def vocabulary_size(self) -> int:
        return self._ids.tokenizer.get_vocab_size()

    def _encode(self, text: str) -> bytes:
        ids = self._ids
        if len(ids) > self._remember:
            ids.clear()
        flat = text.replace("\n", " ")
        # printable text has no white space but single blanks; other text is compared word by word
        if "  " in flat or flat[0] == " " or flat[-1] == " " or not flat.isprintable() and " ".join(flat.split()) != flat:
            return ids.whole(text)
        if any(start in text for start in ids.special):
            return ids.whole(text)
        if ids.lead:
            flat = ("\n" + text).replace("\n", " \n")[1:]
        return b"".join(map(ids.__getitem__, flat.split(" ")))[4 * len(ids.lead) :]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; null has none."""
        return [self._encode(t) if t else b"" for t in texts]


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str, remember: int = 1_000_000) -> TextEncoder:
    """The encoder of a vocabulary file, kept with its words from task to task."""
    return TextEncoder(vocabulary, remember)
