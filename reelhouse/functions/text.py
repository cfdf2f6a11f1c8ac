"""Text helpers: URL form encoding, title normalisation and year extraction."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def form_encode(text: Column) -> Column:
    """HTML-form encoding of UTF-8 text: letters, digits and "-_.*" kept,
    space as "+", every other byte as upper-case %XX. NULL stays NULL."""
    return F.url_encode(text)


@pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark has no built-in for it, so it runs Arrow-batched."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def fold_case_and_space(text: Column) -> Column:
    """Lower case, every run of white space as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def normalize_title(text: Column) -> Column:
    """Title comparison form: NFC, lower case, trimmed, inner white space collapsed.

    Lower-casing can leave text that is no longer NFC, so that form is taken
    again at the end. It calls a pandas UDF, so apply it to distinct titles
    rather than to every list position.
    """
    return nfc(fold_case_and_space(nfc(text)))


def extract_year(release_date: Column) -> Column:
    """Text before the first hyphen, or the whole text when it has none."""
    return F.substring_index(release_date, "-", 1)
