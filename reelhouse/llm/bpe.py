"""Byte-pair encoding of whole texts, and the way back from token ids to text.

A tokenizer file names the rules before the merges (its normaliser and how it cuts
a text into pieces) and the merges themselves. Each piece starts as single symbols.
A priority queue holds the neighbours that can merge, best rank first; the symbols
form a doubly linked list, so that a merge costs no copying. Entries whose symbols
have merged otherwise in the meantime are skipped when they come up.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from array import array

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# About 150 MB in each Python worker. Further words are encoded each time they occur.
CACHED_WORDS = 500_000
LONGEST_CACHED = 64
MARKS = ".,;:!?"
# Bits of a token id, and of a place in a piece, where two numbers share one.
PAIR, PLACE = 24, 40
LAST_PLACE = (1 << PLACE) - 1


class BytePairEncoder:
    """The vocabulary and merges of one tokenizer file, for tokenizers that drop white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        vocabulary: dict[str, int] = rules["model"]["vocab"]
        end = rules["model"]["end_of_word_suffix"] or ""
        self.symbols = {s: i for s, i in vocabulary.items() if len(s) == 1}
        self.last_symbols = {s: vocabulary[s + end] for s in self.symbols if s + end in vocabulary}
        # A pair of neighbours, as one number, to the rank of its merge; a rank to the id of what it makes.
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules["model"]["merges"]]
        self.ranks = {a << PAIR | b: rank for rank, (a, b, _) in enumerate(merges)}
        self.made = [made for _, _, made in merges]
        self.specials = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        self.strings = {i: s for s, i in [*vocabulary.items(), *self.specials.items()]}
        whole = Tokenizer.from_file(path)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece: its symbols after all merges, the lowest rank first, from the left."""
        ids = [self.symbols[s] for s in piece[:-1]]
        ids.append(self.last_symbols[piece[-1]])
        n, rank_of, made = len(ids), self.ranks.get, self.made
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []  # rank and place of the left symbol, as one number
        for i in range(n - 1):
            if (rank := rank_of(ids[i] << PAIR | ids[i + 1])) is not None:
                queue.append(rank << PLACE | i)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> PLACE, entry & LAST_PLACE
            j = after[i]
            if j == n or ids[i] < 0 or rank_of(ids[i] << PAIR | ids[j]) != rank:
                continue  # one of the two has merged with another since
            ids[i], ids[j] = made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(ids[i] << PAIR | ids[k])) is not None:
                    heapq.heappush(queue, rank << PLACE | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(ids[h] << PAIR | ids[i])) is not None:
                heapq.heappush(queue, rank << PLACE | h)
        return [i for i in ids if i >= 0]

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = array("I", self.merge(piece)).tobytes()
            if len(piece) <= LONGEST_CACHED and len(self.pieces) < CACHED_WORDS:
                self.pieces[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        """The ids of text without spaces. Names of special tokens in it become those tokens."""
        if word.isascii():  # most words are one piece, with a mark after it or without, and only need lower case
            if word.isalpha():
                return self.piece(word.lower())
            if word[-1] in MARKS and word[:-1].isalpha():
                return self.piece(word[:-1].lower()) + self.piece(word[-1])
        out, at = [], 0
        for found in [*self.special.finditer(word), None]:
            plain = word[at : found.start() if found else None]
            if plain:
                out += [self.piece(p) for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(plain))]
            if found:
                out.append(array("I", [self.specials[found[0]]]).tobytes())
                at = found.end()
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        No piece reaches across a space, so every word is encoded by itself,
        and most words only once.
        """
        if text.isascii() and "<|" not in text:  # what may name a special token keeps its case
            text = text.lower()
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        known = self.words
        extra = {}
        for w in set(words).difference(known):
            keep = len(w) <= LONGEST_CACHED and len(known) < CACHED_WORDS
            (known if keep else extra)[w] = self.word(w)
        if extra:
            return b"".join([known[w] if w in known else extra[w] for w in words])
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The strings of the vocabulary that ``ids`` name, with a space between them. Unknown ids add nothing."""
        strings = self.strings
        numbers = array("I", ids)
        try:
            return " ".join(map(strings.__getitem__, numbers))
        except KeyError:
            return " ".join([strings[i] for i in numbers if i in strings])


@functools.lru_cache(maxsize=1)
def byte_pair_encoder(path: str) -> BytePairEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return BytePairEncoder(path)


def encode_text(text: Column, tokenizer: str) -> Column:
    """The token ids of ``text``, as little-endian unsigned 32-bit integers in a binary column.

    Whole texts of any length are encoded; null counts as empty and has no ids.
    ``tokenizer`` is a file that every executor has at the same path.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = byte_pair_encoder(tokenizer).encode
        return pa.array((encode(x.as_py() or "") for x in texts), pa.binary())

    # Spark would otherwise encode a text anew for each use of its ids.
    return encoded.asNondeterministic()(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text that token ids (as ``encode_text`` gives them) stand for. Null stays null."""

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        decode = byte_pair_encoder(tokenizer).decode
        return pa.array((decode(x.as_py()) if x.is_valid else None for x in values), pa.string())

    return decoded(ids)
