"""JSON helpers for raw response bodies and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_one_value(body: Column) -> Column:
    """True when the text is a single JSON value with nothing after it.

    Spark's JSON functions stop at the end of the first value, so the text is
    read as the only element of an array. A bracket in the text could end that
    array early, and what follows would go unseen. So an element is put after
    the text as well, and both must be found.
    """
    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(end)))

    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def json_keys(body: Column) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not a JSON object."""
    return F.when(is_one_value(body), F.json_object_keys(body))


def is_json_object(body: Column) -> Column:
    """True when the text is a complete JSON object (truncated text is not)."""
    return F.coalesce(json_keys(body).isNotNull(), F.lit(False))


def is_json(body: Column) -> Column:
    """True when the text is any complete JSON value: object, array or scalar."""
    return is_one_value(body)


def genre_ids_to_json(ids: Column) -> Column:
    """Compact JSON text of an integer list, e.g. ``[18,80]``; NULL stays NULL."""
    return F.to_json(ids)


def genre_ids_from_json(text: Column) -> Column:
    """Integer list from its JSON text; text that is not such a list gives NULL."""
    return F.from_json(text, T.ArrayType(T.IntegerType()))
