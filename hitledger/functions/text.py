"""String column helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import length, substr, substring_index, translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, as required for host names and file extensions."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def before_first(text: Column | str, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def after_first(text: Column | str, separator: str) -> Column:
    """Return the text after the first separator, or ``''`` if there is none."""
    return substr(text, length(before_first(text, separator)) + len(separator) + 1)
