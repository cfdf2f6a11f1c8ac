"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import random
from array import array

import pytest
from tokenizers import Tokenizer

from reelhouse.llm import queries
from reelhouse.llm.bpe import BytePairEncoder
from reelhouse.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_random_characters(library):
    """Texts made up of any characters, marks and names of special tokens."""
    rng = random.Random(5)
    encoder = BytePairEncoder(default_tokenizer())
    pool = [chr(c) for c in range(1, 0x3100)] + list(" .,;!?'s\n\t") * 60 + ["<|endoftext|>", "<|EndOfText|>", "'LL"] * 30
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 15))) for _ in range(8000)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == array("I", expected.ids).tobytes(), ascii(text)
