"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array

END_OF_TEXT = 1
# About 150 MB in each Python worker. Further words are encoded each time they occur.
CACHED_WORDS = 800_000
LONGEST_CACHED = 64
MARKS = ".,;:!?"


def default_tokenizer() -> str:
    """The tokenizer file to use when a job names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stays_letters(word: str) -> bool:
    """Whether ``word`` is only letters to the tokenizer too, which composes and lower-cases it first.

    Some letters end in a combining mark then, and that is no letter: it would join the mark after the word.
    """
    return word.isalpha() if word.isascii() else unicodedata.normalize("NFC", word).lower().isalpha()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    For tokenizers that lower-case, drop white space and never join text
    across it nor letters to marks, so the ids of a text are those of its words
    in turn. Most words recur, so each is encoded once and then looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.marks = {m: array("I", self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in MARKS}
        self.end = array("I", [END_OF_TEXT]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` and the end-of-text id. Null counts as empty."""
        text = text or ""
        if text.isascii() and "<|" not in text:  # what looks like a special token keeps its case
            text = text.lower()
        # These characters are white space to every tokenizer; rarer kinds stay inside a "word".
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        known = self.known
        new = set(words).difference(known)
        if new:
            # A word and the mark after it are separate to the tokenizer, so only the word is encoded.
            marked = [w for w in new if w[-1] in MARKS and stays_letters(w[:-1])]
            new.update(w[:-1] for w in marked)
            plain = [w for w in new.difference(marked) if w not in known]
            found = self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)
            known.update((w, array("I", x.ids).tobytes()) for w, x in zip(plain, found, strict=True))
            known.update((w, known[w[:-1]] + self.marks[w[-1]]) for w in marked)
        ids = b"".join(map(known.__getitem__, words)) + self.end
        full = len(known) > CACHED_WORDS
        for w in new:
            if full or len(w) > LONGEST_CACHED:
                known.pop(w, None)
        return ids


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return WordEncoder(path)
