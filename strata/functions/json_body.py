"""JSON bodies as variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The text as a variant; NULL unless it is one JSON value and nothing
    else.  Spark's parser stops after the first value, so the text is read as
    a member of an object whose last key must still be there."""
    held = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(',"~end":1}')))
    keys = F.map_keys(F.try_variant_get(held, "$", "map<string,variant>"))
    return F.when((F.size(keys) == 2) & F.array_contains(keys, "~end"), F.try_variant_get(held, "$.body", "variant"))
