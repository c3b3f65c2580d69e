"""Suffix array construction using prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects
content-defined windows of the text as triggers. A phrase runs from the start of one trigger to the
end of the next, so no phrase suffix longer than a trigger can be a proper prefix of another. Text
suffixes can therefore be sorted by the dictionary rank of their phrase suffix, with ties broken by
the rank of the following parse suffix.

Here a window is a trigger if its minimum hash is at its first or last position. This bounds the
phrase length by the match length, even in periodic text. Equal strings of the match length thus
end their first phrase at the same trigger, so the sort can be sharded by trigger.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.arrays import (
    sliding_uint64,
    expand_counts,
    hash_columns,
    sizes_to_offsets,
    run_flags,
)

HASHED_BYTES = 4
HASH_BASE = np.uint32(2_654_435_761)

# An entry is a row of bytes: a phrase aligned at its closing trigger, a prefix of the parse
# suffix starting at that trigger, then the ``near`` and ``far`` values of its ``Phrases`` row.
NEAR, FAR = -2, -1


class Phrases(NamedTuple):
    """Phrases identified by their closing ``trigger`` offset and their ``text`` index.

    Each row represents the suffixes that start ``near`` to ``far`` bytes before the trigger.
    """

    trigger: np.ndarray
    text: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Phrases":
        """Select phrases by index array, boolean mask or slice."""
        return Phrases(*(column[rows] for column in self))

    def split(self, mask: np.ndarray) -> tuple["Phrases", np.ndarray]:
        """Explode the phrases selected by ``mask`` into one row per suffix, keeping the rest.

        Return the resulting phrases and the original index of each row.
        """
        rows, offset = expand_counts(np.where(mask, self.far - self.near + 1, 1))
        trigger, text, near, far = self.take(rows)
        return (
            Phrases(
                trigger, text, near + offset, np.where(mask[rows], near + offset, far)
            ),
            rows,
        )


class SuffixArray(NamedTuple):
    """Sorted suffixes, each starting ``distance`` bytes before the trigger of its ``entry``.

    ``differs`` is false where a suffix shares its first ``match_bytes`` bytes with the previous one.
    """

    entry: np.ndarray
    distance: np.ndarray
    differs: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser that sorts suffixes just enough to find ``match_bytes``-byte matches."""

    match_bytes: int

    def __post_init__(self) -> None:
        if not 12 <= self.match_bytes <= 500:
            raise ValueError("a match must have between 12 and 500 bytes")

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers, in bytes."""
        return (self.match_bytes - HASHED_BYTES) // 2

    @property
    def window(self) -> int:
        """The length of a trigger, in bytes."""
        return self.gap + HASHED_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each trigger in ``data``."""
        if len(data) < self.window:
            return np.zeros(0, np.int64)
        hashes = np.zeros(len(data) - HASHED_BYTES + 1, np.uint32)
        for offset in range(HASHED_BYTES):
            hashes += data[offset : offset + len(hashes)]
            hashes *= HASH_BASE
        rolling_min, width = hashes, 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            rolling_min == np.minimum(hashes[: -self.gap], hashes[self.gap :])
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts between ``offsets`` into phrases, skipping suffixes too short to match."""
        trigger = self.triggers(data)
        text_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(trigger, offsets))
        )
        far = np.minimum(np.diff(trigger, prepend=0), trigger - offsets[text_idx])
        near = np.maximum(1, trigger + self.match_bytes - offsets[text_idx + 1])
        return Phrases(trigger, text_idx, near, far).take(near <= far)

    def entries(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Build an entry for each phrase, zeroing the bytes that none of its matches cover."""
        width = self.gap + self.match_bytes + 1
        entries = sliding_window_view(np.pad(data, (self.gap, width)), width)[
            phrases.trigger
        ]
        offset = np.arange(width) - self.gap
        distance = np.arange(self.gap + 1)[:, None]
        entries *= (offset >= -distance).view(np.uint8)[phrases.far]
        entries *= (offset < self.match_bytes - distance).view(np.uint8)[phrases.near]
        entries[:, NEAR], entries[:, FAR] = phrases.near, phrases.far
        return entries

    def trigger_hashes(self, entries: np.ndarray) -> np.ndarray:
        """Hash the closing trigger of each entry."""
        starts = np.arange(len(entries)) * entries.shape[1] + self.gap
        return string_hashes(entries.ravel(), starts, self.window)

    def suffix_array(self, entries: np.ndarray) -> SuffixArray:
        """Sort all suffixes of ``entries`` by their first ``match_bytes`` bytes."""
        suffix_offsets, dictionary_ranks = self._sort_dictionary(entries)
        parse_ranks, lcp_lengths = self._sort_parse(entries)

        near = entries[:, NEAR].astype(np.int64)
        far = entries[:, FAR]
        entry_idx, offset = expand_counts(far - near + 1)
        distance = near[entry_idx] + offset
        phrase_suffix_ranks = dictionary_ranks[suffix_offsets[entry_idx] + distance - 1]
        order = np.argsort(phrase_suffix_ranks * len(entries) + parse_ranks[entry_idx])
        entry_idx = entry_idx[order]
        distance = distance[order]

        # The further before the trigger a match starts, the fewer parse suffix bytes must agree.
        required_lcp = self.match_bytes - np.arange(self.gap + 1)[:, None]
        parse_run_ids = np.cumsum(lcp_lengths < required_lcp, axis=1, dtype=np.int32)
        differs = run_flags(
            phrase_suffix_ranks[order], parse_run_ids[distance, parse_ranks[entry_idx]]
        )
        return SuffixArray(entry_idx, distance, differs)

    def _sort_dictionary(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's offset into the phrase suffix ranks, and the ranks themselves.

        The ranks for a phrase are contiguous, starting with its shortest suffix.
        """
        max_length = self.gap + self.window
        phrase_ids, dictionary = distinct_rows(
            np.hstack([entries[:, :max_length], entries[:, FAR:]])
        )
        dictionary_idx, offset = expand_counts(dictionary[:, FAR])
        padded = np.pad(dictionary[:, :max_length], ((0, 0), (0, self.gap)))
        suffixes = sliding_window_view(padded, max_length, axis=1)[
            dictionary_idx, self.gap - 1 - offset
        ]
        return sizes_to_offsets(dictionary[:, FAR])[phrase_ids], _dense_ranks(suffixes)

    def _sort_parse(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's parse suffix rank, and the longest common prefix (LCP) array by rank.

        Phrases are prefix-free, so phrase sequences sort the same by rank as by raw bytes. They are
        shuffled as raw bytes, so no shard needs another shard's dictionary.
        """
        suffix_ids, suffixes = distinct_rows(entries[:, self.gap : NEAR])
        ranks = _dense_ranks(suffixes)
        sorted_suffixes = suffixes[np.argsort(ranks)]
        return ranks[suffix_ids], np.append(
            0, (sorted_suffixes[1:] != sorted_suffixes[:-1]).argmax(axis=1)
        )


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each offset in ``starts``. ``length`` must be at least 8."""
    words = sliding_uint64(data)
    return hash_columns(
        *(words[starts + min(offset, length - 8)] for offset in range(0, length, 8))
    )


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode byte rows, returning each row's dictionary index and the distinct rows."""
    encoded = _as_binary(rows).dictionary_encode()
    shape = len(encoded.dictionary), rows.shape[1]
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], np.uint8, shape[0] * shape[1]
    )
    return encoded.indices.to_numpy(), distinct.reshape(shape)


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    return pc.rank(_as_binary(rows), tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _as_binary(rows: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows))]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
