"""Extract letter bytes from batches of text as input for feature hashing."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, make_valid_utf8

from duebook.llm.arrays import flatten_bytes

_LETTER_TABLE = np.arange(256, dtype=np.uint8)
_LETTER_TABLE[
    [code for code in range(128) if chr(code) not in string.ascii_lowercase]
] = 0

# UTF-8 lead byte and sequence length for the symbol ranges U+0080 to U+00BF and U+2000 to U+2FFF.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


def pad_text(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8 with a space on each side, so words never span rows."""
    return concat(lit(" "), make_valid_utf8(coalesce(text, lit(""))), lit(" "))


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ``pad_text`` output and apply ``flatten_bytes``, setting non-letter bytes to 0."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = _LETTER_TABLE[data]
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        letters[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = 0
    return letters, offsets
