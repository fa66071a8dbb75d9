"""Text expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when


def lower_case(code: Column) -> Column:
    """Lowercase a code, with a fast path for the common ASCII case.

    Spark's ``lower`` spends seconds building Unicode tables on first use in each executor.
    """
    is_ascii = octet_length(code) == length(code)
    ascii_lowered = translate(code, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, ascii_lowered).otherwise(lower(code))
