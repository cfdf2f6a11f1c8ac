"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation. The one exception is Unicode
normalisation, which Spark has no built-in for; it is an Arrow-batched
pandas UDF meant to run on distinct values only.
"""

from reelhouse.functions.json import (
    genre_ids_from_json,
    genre_ids_to_json,
    is_json,
    is_json_object,
    json_keys,
)
from reelhouse.functions.numbers import half_up_mean, parse_rating, parse_vote_count
from reelhouse.functions.text import extract_year, form_encode, normalize_title, nfc

__all__ = [
    "extract_year",
    "form_encode",
    "genre_ids_from_json",
    "genre_ids_to_json",
    "half_up_mean",
    "is_json",
    "is_json_object",
    "json_keys",
    "nfc",
    "normalize_title",
    "parse_rating",
    "parse_vote_count",
]
