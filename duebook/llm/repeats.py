"""Cross-document substring deduplication using a sharded suffix array.

Tasks parse their documents into phrases (see ``prefix_free``) and partition the distinct phrases by
their closing trigger. Each shard sorts its dictionary and its part of the parse, combines them into
the corpus suffix order, and finds duplicates by comparing adjacent suffixes. Matches are always
compared byte for byte; hashes are only used for partitioning.

Skew is handled in two ways. Identical phrases are deduplicated before and after the shuffle, and
suffixes around a hot trigger (frequent in many contexts) are each partitioned by their full match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from duebook.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_sizes,
    hash_columns,
    sizes_to_offsets,
    split_batches,
    run_flags,
    run_starts,
)
from duebook.llm.documents import text_or_empty
from duebook.llm.prefix_free import NEAR, Parser, Phrases, distinct_rows, string_hashes
from duebook.operators.joins import stack
from duebook.session import get_shuffle_partitions, with_setting
from duebook.sources.workspace import materialize

MATCH_BYTES = 50
SHARD_BYTES = 2 << 20
PASSES = 2

# Bytes of text parsed at once. Longer documents are split into overlapping chunks.
STRETCH_BYTES = 4 << 20

# Expected sample count of a trigger that would fill a quarter of a shard. The sample and the cap
# on hot triggers affect shard balance, never the result.
HOT_TRIGGER_THRESHOLD = 32
MAX_HOT_TRIGGERS = 1 << 20

# A chunk of prose has fewer phrases than this, but a run of one character has one per byte.
PHRASES_AT_ONCE = 400_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OUTPUT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"

# ``tag`` distinguishes texts that share an id. ``opens`` marks the first occurrence of each entry.
_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("tag", "i4"), ("trigger", "i4"), ("opens", "?")]
)
_SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("tag", "i4"), ("start", "i4"), ("end", "i4")]
)
_SHARD_PAYLOAD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "entries": pa.binary(),
        "occurrences": pa.binary(),
        "spans": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passes: int = PASSES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``match_bytes`` bytes that also
    occurs in a document with a smaller id. Spans are maximal and end-exclusive; they may split a
    multi-byte character, so ``kept`` is binary. Null text is treated as empty. Rows that share an id
    are not deduplicated against each other, and rows with a null id are excluded from matching.

    Each task sorts the suffixes of about ``shard_bytes`` of text at a time. Shards are processed in
    ``passes`` passes, each of which rereads the corpus but needs proportionally less shuffle disk.
    """
    parser = Parser(match_bytes)
    texts = docs.select(
        col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("tag"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    chunks = _split_overlapping_chunks(texts, match_bytes)
    total_bytes = chunks.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    num_shards = total_bytes // (shard_bytes * passes) + 1
    hot_triggers = _find_hot_triggers(chunks, parser, shard_bytes)

    # Sort deterministically so that a retried task emits identical payloads.
    chunks = chunks.sortWithinPartitions("doc_id", "tag", "offset")
    with with_setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        pass_spans = [
            materialize(
                _SuffixSortPass(
                    parser, hot_triggers, num_shards, passes, i
                ).repeated_spans(chunks)
            )
            for i in range(passes)
        ]
    join_keys = ["doc_id", "tag"]
    spans = (
        stack(*pass_spans)
        .groupBy(*join_keys)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return texts.join(spans, join_keys, "left").mapInArrow(
        _remove_spans, _OUTPUT_SCHEMA
    )


@dataclass(frozen=True)
class _SuffixSortPass:
    """Pass ``number`` of ``passes``, which sorts its subset of the suffixes in ``shards`` shards."""

    parser: Parser
    hot_triggers: np.ndarray
    shards: int
    passes: int
    number: int

    def repeated_spans(self, chunks: DataFrame) -> DataFrame:
        payloads = chunks.mapInArrow(
            self._send, "shard int, entries binary, occurrences binary, spans binary"
        )
        num_partitions = min(self.shards, get_shuffle_partitions(chunks.sparkSession))
        partitioned = payloads.repartitionById(
            num_partitions, "shard"
        ).sortWithinPartitions("shard")
        return partitioned.mapInArrow(
            self._receive, "doc_id long, tag int, start int, end int"
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", STRETCH_BYTES):
            data, offsets = flatten_bytes(batch["bytes"])
            all_phrases = self.parser.phrases(data, offsets)
            for start in range(0, len(all_phrases.trigger), PHRASES_AT_ONCE):
                phrase_batch = all_phrases.take(slice(start, start + PHRASES_AT_ONCE))
                phrases, shard_ids = self._due(data, phrase_batch)
                if len(shard_ids):
                    entries = self.parser.entries(data, phrases)
                    payloads = self._parcels(
                        entries, _build_occurrences(batch, offsets, phrases), shard_ids
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(payloads), _SHARD_PAYLOAD_SCHEMA
                    )

    def _due(self, data: np.ndarray, phrases: Phrases) -> tuple[Phrases, np.ndarray]:
        """Return the phrases assigned to this pass and their shard ids."""
        hashes = string_hashes(data, phrases.trigger, self.parser.window)
        if (is_hot := np.isin(hashes, self.hot_triggers)).any():
            phrases, rows = phrases.split(is_hot)
            hashes, is_hot = hashes[rows], is_hot[rows]
            starts = (phrases.trigger - phrases.near)[is_hot]
            hashes[is_hot] = string_hashes(data, starts, self.parser.match_bytes)
        shard_ids, pass_ids = np.divmod(
            hashes % np.uint64(self.shards * self.passes), self.passes
        )
        in_pass = pass_ids == self.number
        return phrases.take(in_pass), shard_ids[in_pass].astype(np.int64)

    def _parcels(
        self, entries: np.ndarray, occurrences: np.ndarray, shard_ids: np.ndarray
    ) -> Iterator[dict]:
        """Yield known duplicate spans, then each shard's distinct entries and unresolved occurrences."""
        entry_ids, unique_entries = distinct_rows(entries)
        spans, rows = self._thinned(entry_ids, unique_entries, occurrences)
        if len(spans):
            any_shard = (
                int(hash_columns(spans["doc_id"][:1], spans["start"][:1])[0])
                % self.shards
            )
            yield {"shard": any_shard, "spans": _compress_array(spans)}
        rows = rows[np.argsort(shard_ids[rows], kind="stable")]
        for shard_rows in np.split(rows, run_starts(shard_ids[rows])[1:]):
            entry_bytes, occurrence_bytes = map(
                _compress_array,
                _group_occurrences(
                    entry_ids[shard_rows], unique_entries, occurrences[shard_rows]
                ),
            )
            yield {
                "shard": int(shard_ids[shard_rows[0]]),
                "entries": entry_bytes,
                "occurrences": occurrence_bytes,
            }

    def _thinned(
        self, entry_ids: np.ndarray, unique_entries: np.ndarray, occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return spans where an entry recurs in a later document, and the other rows sorted by entry."""
        is_duplicate = (
            occurrences["doc_id"]
            > _min_by_group(entry_ids, occurrences["doc_id"])[entry_ids]
        )
        near, far = unique_entries[entry_ids[is_duplicate], NEAR:].T
        rows = np.flatnonzero(~is_duplicate)
        sorted_rows = rows[np.argsort(entry_ids[rows], kind="stable")]
        return self._spans(occurrences[is_duplicate], near, far), sorted_rows

    def _receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = (payload for batch in batches for payload in batch.to_pylist())
        for _, shard_payloads in groupby(payloads, itemgetter("shard")):
            yield from map(_span_batch, self._gather_shard(shard_payloads))

    def _gather_shard(self, payloads: Iterator[dict]) -> Iterator[np.ndarray]:
        """Yield one shard's duplicate spans, deduplicating entries across tasks as the buffer fills."""
        buffer, count, limit = [], 0, PHRASES_AT_ONCE
        for payload in payloads:
            if payload["spans"]:
                yield _decompress_array(payload["spans"], _SPAN_DTYPE)
                continue
            occurrences = _decompress_array(payload["occurrences"], _OCCURRENCE_DTYPE)
            entries = _decompress_array(payload["entries"], np.uint8).reshape(
                occurrences["opens"].sum(), -1
            )
            buffer.append((entries, occurrences))
            count += len(occurrences)
            if count > limit:
                entries, occurrences = map(np.concatenate, zip(*buffer))
                entry_ids, unique_entries = distinct_rows(entries)
                entry_ids = entry_ids[np.cumsum(occurrences["opens"]) - 1]
                spans, rows = self._thinned(entry_ids, unique_entries, occurrences)
                yield spans
                buffer = [
                    _group_occurrences(
                        entry_ids[rows], unique_entries, occurrences[rows]
                    )
                ]
                count = len(rows)
                limit = max(limit, 2 * len(rows))
        if buffer:
            yield self._repeats_in_shard(*map(np.concatenate, zip(*buffer)))

    def _repeats_in_shard(
        self, entries: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        doc_ids = occurrences["doc_id"][occurrences["opens"]]

        # Skip triggers that occur in only one document: their suffixes cannot match across documents.
        _, trigger_ids = np.unique(
            self.parser.trigger_hashes(entries), return_inverse=True
        )
        is_later_doc = doc_ids > _min_by_group(trigger_ids, doc_ids)[trigger_ids]
        candidates = np.flatnonzero(np.bincount(trigger_ids, is_later_doc)[trigger_ids])
        if not len(candidates):
            return np.zeros(0, _SPAN_DTYPE)

        suffixes = self.parser.suffix_array(entries[candidates])
        entry_ids = candidates[suffixes.entry]
        match_ids = np.cumsum(suffixes.differs) - 1
        is_duplicate = (
            doc_ids[entry_ids] > _min_by_group(match_ids, doc_ids[entry_ids])[match_ids]
        )

        # An entry's matches all overlap, so its nearest and furthest duplicates bound a single span.
        near = np.full(len(entries), self.parser.gap)
        far = np.zeros(len(entries), np.int64)
        np.minimum.at(near, entry_ids[is_duplicate], suffixes.distance[is_duplicate])
        np.maximum.at(far, entry_ids[is_duplicate], suffixes.distance[is_duplicate])
        occurrence_to_entry = np.cumsum(occurrences["opens"]) - 1
        has_match = far[occurrence_to_entry] > 0
        return self._spans(
            occurrences[has_match],
            near[occurrence_to_entry[has_match]],
            far[occurrence_to_entry[has_match]],
        )

    def _spans(
        self, occurrences: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Convert matches to byte spans, merging consecutive spans that overlap or touch."""
        starts = occurrences["trigger"] - far
        ends = occurrences["trigger"] - near + self.parser.match_bytes
        is_start = run_flags(occurrences["doc_id"], occurrences["tag"])
        is_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
        spans = np.zeros(is_start.sum(), _SPAN_DTYPE)
        spans["doc_id"], spans["tag"] = (
            occurrences["doc_id"][is_start],
            occurrences["tag"][is_start],
        )
        spans["start"], spans["end"] = starts[is_start], np.maximum.reduceat(
            ends, is_start.nonzero()[0]
        )
        return spans


def _build_occurrences(
    batch: pa.RecordBatch, offsets: np.ndarray, phrases: Phrases
) -> np.ndarray:
    occurrences = np.zeros(len(phrases.text), _OCCURRENCE_DTYPE)
    for name in ("doc_id", "tag"):
        occurrences[name] = batch[name].to_numpy()[phrases.text]
    shift = batch["offset"].to_numpy() - offsets[:-1]
    occurrences["trigger"] = phrases.trigger + shift[phrases.text]
    return occurrences


def _group_occurrences(
    entry_ids: np.ndarray, unique_entries: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries and their grouped occurrences. Input must be sorted by entry id."""
    occurrences["opens"] = run_flags(entry_ids)
    return unique_entries[entry_ids[occurrences["opens"]]], occurrences


def _split_overlapping_chunks(texts: DataFrame, match_bytes: int) -> DataFrame:
    """Split texts into chunks with an ``offset``, overlapping so each match lies in exactly one."""
    max_offset = octet_length("bytes") - match_bytes
    chunk = substring("bytes", col("offset") + 1, STRETCH_BYTES + match_bytes - 1)
    return (
        texts.filter(col("doc_id").isNotNull() & (max_offset >= 0))
        .withColumn("offset", explode(sequence(lit(0), max_offset, lit(STRETCH_BYTES))))
        .withColumn("bytes", chunk)
    )


def _find_hot_triggers(
    chunks: DataFrame, parser: Parser, shard_bytes: int
) -> np.ndarray:
    """Return the hashes of triggers too frequent for a single shard, estimated from a sample."""
    phrases_per_shard = 2 * shard_bytes // parser.gap
    sample_modulus = max(1, phrases_per_shard // (4 * HOT_TRIGGER_THRESHOLD))

    def count_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", STRETCH_BYTES):
            data, offsets = flatten_bytes(batch["bytes"])
            hashes = string_hashes(
                data, parser.phrases(data, offsets).trigger, parser.window
            )
            hash_counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(list(hash_counts), ["trigger", "seen"])

    sample = chunks.filter(pmod(xxhash64("doc_id", "offset"), lit(sample_modulus)) == 0)
    counts = (
        sample.mapInArrow(count_triggers, "trigger long, seen long")
        .groupBy("trigger")
        .sum("seen")
    )
    hot_triggers = counts.filter(col("sum(seen)") >= HOT_TRIGGER_THRESHOLD).orderBy(
        desc("sum(seen)"), "trigger"
    )
    return (
        hot_triggers.limit(MAX_HOT_TRIGGERS)
        .toArrow()["trigger"]
        .to_numpy()
        .view(np.uint64)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's overlapping or adjacent ``spans`` and remove them from its ``bytes``."""
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        row_ids, starts, ends = _merge_spans(batch["spans"], offsets)
        span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
        bounds = [starts - offsets[row_ids], ends - offsets[row_ids]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": binary_array(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each merged span's row index and its start and end in the flattened byte buffer."""
    row_ids = np.repeat(np.arange(len(spans)), list_sizes(spans))
    starts, ends = (
        column.to_numpy() + offsets[row_ids] for column in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = run_flags(row_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return row_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _decompress_array(compressed: bytes, kind: DTypeLike) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), kind)


def _span_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
    )
