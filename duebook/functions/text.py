"""String defaults and normalization. Explicit character maps keep results locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rtrim, translate, trim, when

# Turkish letters and the ASCII substitutes used in manual data entry.
TURKISH_LETTERS = "çğıöşüÇĞİÖŞÜ"
ASCII_EQUIVALENTS = "cgiosucgiosu"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_code(code: Column | str) -> Column:
    """Uppercase ASCII letters and trim trailing spaces to match a case-insensitive collation."""
    trimmed = rtrim(code)
    uppercased = translate(trimmed, ascii_lowercase, ascii_uppercase)
    # Few codes contain lowercase letters, and checking for them is much cheaper than translating.
    return when(trimmed.rlike("[a-z]"), uppercased).otherwise(trimmed)


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces and convert ASCII and Turkish letters to lowercase ASCII."""
    return translate(
        trim(name),
        ascii_uppercase + TURKISH_LETTERS,
        ascii_lowercase + ASCII_EQUIVALENTS,
    )
