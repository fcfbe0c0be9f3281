"""Text normalization for matching inconsistently formatted values."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")
