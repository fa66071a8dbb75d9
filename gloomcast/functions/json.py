"""Strict JSON parsing that rejects trailing content."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, from_json, inline, lit

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "timeZone": "UTC",
}
_SENTINEL_KEY = uuid.uuid4().hex


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is exactly one JSON value of ``schema``.

    Spark stops parsing after the first value, so the text is wrapped in an envelope ending in a
    random sentinel key. Input that escapes the envelope either adds a key or hides the sentinel.
    """
    envelope = concat(
        lit('{"_parts":{"found":['), text, lit(f'],"{_SENTINEL_KEY}":[]}}}}')
    )
    parsed = from_json(
        envelope,
        f"_parts map<string, array<{schema}>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_sql = (
        f"_corrupt IS NULL AND map_keys(_parts) = array('found', '{_SENTINEL_KEY}')"
    )
    # Downstream filters cannot be pushed below a generator, so each text is parsed only once.
    return df.select("*", inline(array(parsed))).selectExpr(
        "* EXCEPT (_parts, _corrupt)",
        f"IF({is_valid_sql} AND size(_parts.found) = 1, get(_parts.found, 0), NULL) AS {output_col}",
    )
