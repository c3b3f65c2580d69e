"""Byte-level BPE as column functions: encode, decode, append and edit.

Text is pre-tokenized with ``SPLIT_PATTERN`` and each piece is encoded independently, without
special tokens. Each task encodes distinct words once, in sorted order, so that each word can reuse
the prefix table (see ``bpe_prefixes``) of the previous word.
"""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, size

from duebook.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    flatten_bytes,
    list_sizes,
    sizes_to_offsets,
    batch_slices,
    text_udf,
)
from duebook.llm.bpe_prefixes import PrefixTable, Vocabulary

# Pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ENCODE_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 300_000


def load_vocabulary(
    directory: str | None = None, filename: str = MULTILINGUAL_RANKS
) -> Vocabulary:
    """Load a rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the machine that builds the query plan.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Vocabulary.from_file(Path(directory, filename))


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add token ``ids`` and ``n_tokens`` to every row of ``docs``, including duplicates."""
    encoded = docs.withColumn("ids", encode("text", vocabulary, verify))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def encode(text: Column | str, vocabulary: Vocabulary, verify: bool = False) -> Column:
    """Encode text as token ids. Null or empty text has no tokens; invalid UTF-8 becomes U+FFFD.

    With ``verify``, the ids are decoded immediately and the job fails if they do not round-trip.
    """
    encoder = _Encoder(vocabulary)
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        if verify and not _decode_ids(ids, tokens).equals(texts.cast(pa.binary())):
            raise RuntimeError("token ids do not decode to their text")
        return ids

    return text_udf(encode_batch, "array<int>", _ENCODE_BATCH_BYTES)(
        make_valid_utf8(text)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null decodes to empty bytes; an unknown id raises an error."""
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(list_sizes(batch), BATCH_BYTES):
                yield _decode_ids(batch[batch_slice], tokens)

    return decode_udf(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids``, as from ``encode``, and the bytes ``decoded`` from them.

    Uses one Python worker per task, whereas ``encode`` and ``decode`` would need one each.
    """
    encoder = _Encoder(vocabulary)
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_ids(ids, tokens)], ["ids", "decoded"]
        )

    udf = text_udf(
        round_trip_batch,
        "struct<ids: array<int>, decoded: binary>",
        _ENCODE_BATCH_BYTES,
    )
    return udf(make_valid_utf8(text))


def edit(
    ids: Column, start: Column, end: Column, text: Column, vocabulary: Vocabulary
) -> Column:
    """Replace the byte range ``[start, end)`` with ``text`` and return the updated token ids.

    Only words overlapping or adjacent to the edit are re-encoded, but the result matches a full
    re-encode. Offsets are 0-based and must fall on character boundaries. An offset that is null or
    past the end means the end of the text. Null ``ids`` and ``text`` are treated as empty.
    """
    encoder = _Encoder(vocabulary)

    @arrow_udf("array<int>")
    def edit_udf(
        ids: pa.Array, start: pa.Array, end: pa.Array, text: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (ids, start, end, text))
        return pa.array(map(encoder.edit, *columns), pa.list_(pa.int32()))

    return edit_udf(
        ids, start.cast("long"), end.cast("long"), make_valid_utf8(text).cast("binary")
    )


def append(ids: Column, text: Column, vocabulary: Vocabulary) -> Column:
    """Append ``text`` to an encoded text. The last few existing token ids may change."""
    return edit(ids, lit(None), lit(None), text, vocabulary)


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(tokens.take(ids.flatten()))
    return binary_array(data, offsets[sizes_to_offsets(list_sizes(ids))])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces next to visible ASCII, which are always pre-token boundaries."""
    is_visible = (data > ord(" ")) & (data < 127)
    return (
        np.flatnonzero((data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:]))
        + 1
    )


class _Encoder:
    """Per-task BPE encoder with prefix tables and a bounded cache of token ids by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.word_table = PrefixTable(vocabulary)
        self.other_table = PrefixTable(vocabulary)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.seen: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_word_starts(data)] = True
        # A trailing space must not be treated as adjacent to the first byte of the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_pylist()
        if len(self.seen) > _WORD_CACHE_SIZE:
            self.seen = {
                word: self.seen[word] for word in distinct_words if word in self.seen
            }
        for word in sorted(set(distinct_words).difference(self.seen)):
            self.seen[word] = array("i", self._ids(word)).tobytes()

        packed_ids = pa.array(
            [self.seen[word] for word in distinct_words], pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(packed_ids.take(words.indices))
        list_offsets = (
            id_offsets[np.searchsorted(boundaries, offsets)] // np.int32().itemsize
        )
        return pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))

    def edit(
        self,
        ids: list[int] | None,
        start: int | None,
        end: int | None,
        text: bytes | None,
    ) -> list[int]:
        ids = ids or []
        tokens = [self.vocabulary.tokens[token_id] for token_id in ids]
        data = b"".join(tokens)
        start, end = (
            len(data) if pos is None else min(pos, len(data)) for pos in (start, end)
        )
        if not 0 <= start <= end:
            raise ValueError(f"cannot replace the bytes from {start} to {end}")

        boundaries = _word_starts(np.frombuffer(data, np.uint8))
        low = boundaries[boundaries + 1 < start].max(initial=0)
        high = boundaries[boundaries - 1 >= end].min(initial=len(data))
        start_idx, end_idx = np.searchsorted(
            sizes_to_offsets(list(map(len, tokens))), [low, high]
        )
        edited_bytes = data[low:start] + (text or b"") + data[end:high]
        return ids[:start_idx] + self._ids(edited_bytes) + ids[end_idx:]

    def _ids(self, data: bytes) -> list[int]:
        """Encode ``data``. Punctuation uses its own table so that word prefixes stay reusable."""
        ids, table = [], self.word_table
        for piece in self.pattern.findall(data.decode()):
            table.rewrite(piece.encode())
            ids += table.tokens()
            table = self.other_table
        return ids
