"""Ids from the word cache equal those of whole texts."""

import random
import sys
import unicodedata
from array import array

from tokenizers import Tokenizer

from reelhouse.llm.tokens import END_OF_TEXT, WordEncoder, default_tokenizer


def test_marks_after_any_letter():
    """Some letters end in a combining mark once lower-cased or composed, and that joins the mark after them."""
    letters = [chr(c) for c in range(0x80, sys.maxunicode) if unicodedata.category(chr(c))[0] == "L" and not 0x3400 <= c < 0xD7A4 and c < 0x20000]
    texts = [f"a{c}{m}" for c in letters for m in ".;"] + ["YEN\u0130.", "\u09a8\u09bf\u09df."]
    encoder, library = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == array("I", [*expected.ids, END_OF_TEXT]).tobytes(), ascii(text)


def test_random_texts():
    """Texts made up of letters of many scripts, marks and white space."""
    rng = random.Random(9)
    pool = [chr(c) for c in range(1, 0x3100)] + list(" .,;!?\n\t") * 100
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 20))) for _ in range(5000)]
    encoder, library = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == array("I", [*expected.ids, END_OF_TEXT]).tobytes(), ascii(text)
