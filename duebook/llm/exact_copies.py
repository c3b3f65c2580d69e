"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

Texts are duplicates if they are identical after removing ASCII whitespace. The fingerprint of the
bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime, so that

    fingerprint(left + right) = fingerprint(left) + base**len(left) * fingerprint(right).

The chunks of a large document can therefore be hashed in parallel and combined afterwards. Matching
fingerprints only identify candidates, which are verified by comparing the bytes of their chunks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    struct,
    substring,
)

from duebook.llm.arrays import BATCH_BYTES, flatten_bytes, segment_sums, text_udf
from duebook.llm.documents import (
    document_key,
    text_or_empty,
    join_document_results,
    exclude_documents,
)
from duebook.operators.joins import salted_join, skew_join
from duebook.session import get_shuffle_partitions
from duebook.sources.workspace import materialize

WHITE_SPACE = " \t\n\v\f\r"
CHUNK_BYTES = 1 << 16

# The two largest primes below 2**31, so that a product of residues fits a signed 64-bit integer.
PRIMES = (2_147_483_647, 2_147_483_629)
HASH_BASE = 1_000_003


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace to normalize text for comparison."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def mark_exact_copies(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Each group keeps the document with the most code points in its original text, breaking ties by
    smallest id, nulls last. ``group_size`` counts rows. Null, empty and whitespace-only texts form
    one group. Duplicate rows get the same result. Neither ``chunk_bytes`` nor ``primes`` affects
    the output.
    """
    return join_document_results(
        docs, _find_exact_duplicates(docs, chunk_bytes, primes)
    )


def drop_exact_copies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, chosen as in ``mark_exact_copies``."""
    duplicates = _find_exact_duplicates(docs, chunk_bytes, PRIMES).filter(~col("kept"))
    return exclude_documents(docs, duplicates, once=True)


def fingerprint_documents(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Compute the ``fingerprint``, ``n_chars`` and row count (``rows``) per document ``key``."""
    if not 0 < chunk_bytes <= BATCH_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {BATCH_BYTES}")
    is_large = octet_length(text_or_empty()) > chunk_bytes
    large_doc_chunks = _split_chunks(docs.filter(is_large), chunk_bytes).repartition(
        get_shuffle_partitions(docs.sparkSession), "key", "place"
    )
    chunks = _split_chunks(docs.filter(~is_large), chunk_bytes).unionByName(
        large_doc_chunks
    )
    hashed = chunks.withColumn("terms", _chunk_hash_udf(chunk_bytes, primes)("chunk"))
    sorted_terms = array_sort(collect_set(struct("place", "terms")))["terms"]
    return hashed.groupBy("key", "n_chars").agg(
        _combine_chunk_hashes(sorted_terms, primes).alias("fingerprint"),
        count_if(col("place") == 0).alias("rows"),
    )


def _split_chunks(docs: DataFrame, chunk_bytes: int, *extra_columns: str) -> DataFrame:
    """Split normalized text into a ``chunk`` per byte offset. Empty text gives one empty chunk."""
    normalized = docs.select(
        document_key(),
        length(text_or_empty()).alias("n_chars"),
        without_white_space(text_or_empty()).cast("binary").alias("bytes"),
        *extra_columns,
    )
    last = greatest(octet_length("bytes") - 1, lit(0))
    exploded = normalized.withColumn(
        "place", explode(sequence(lit(0), last, lit(chunk_bytes)))
    )
    chunk = substring("bytes", col("place") + 1, chunk_bytes)
    return exploded.withColumn("chunk", chunk).drop("bytes")


def _chunk_hash_udf(
    chunk_bytes: int, primes: Sequence[int]
) -> Callable[[Column | str], Column]:
    """Build a UDF that returns a chunk's ``hash`` and ``shift`` (``base**length``) per prime."""
    cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def hash_batch(chunks: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(chunks)
        hashes, shifts = [], []
        for prime in primes:
            if prime not in cache:
                bases = HASH_BASE, pow(HASH_BASE, -1, prime)
                cache[prime] = tuple(
                    _modular_powers(b, prime, BATCH_BYTES + chunk_bytes) for b in bases
                )
            powers, inverse_powers = cache[prime]
            # Multiply the whole batch at once, then rebase each sum to its chunk's start offset.
            sums = segment_sums(data * powers[: len(data)], offsets) % prime
            hashes.append(sums * inverse_powers[offsets[:-1]] % prime)
            shifts.append(powers[np.diff(offsets)])
        columns = [np.column_stack(values).ravel() for values in (hashes, shifts)]
        terms = pa.StructArray.from_arrays(columns, ["hash", "shift"])
        return pa.ListArray.from_arrays(np.arange(len(offsets)) * len(primes), terms)

    return text_udf(hash_batch, "array<struct<hash: long, shift: long>>")


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        next_powers = (
            powers[: count - len(powers)] * pow(base, len(powers), prime) % prime
        )
        powers = np.concatenate([powers, next_powers])
    return powers


def _combine_chunk_hashes(chunk_terms: Column, primes: Sequence[int]) -> Column:
    """Compute the hash and shift of the concatenated chunks for each prime."""

    def combine(index: int, prime: int) -> Column:
        def merge(acc: Column, terms: Column) -> Column:
            term = terms[index]
            return struct(
                ((acc["hash"] + acc["shift"] * term["hash"]) % prime).alias("hash"),
                (acc["shift"] * term["shift"] % prime).alias("shift"),
            )

        return aggregate(chunk_terms, expr("struct(0L AS hash, 1L AS shift)"), merge)

    return struct(
        *(combine(i, prime).alias(f"mod_{prime}") for i, prime in enumerate(primes))
    )


def _find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    fingerprints = materialize(fingerprint_documents(docs, chunk_bytes, primes))
    grouped = materialize(_with_group_stats(fingerprints, ["fingerprint"]))

    candidates = grouped.filter(col("documents") > 1).select("key", "fingerprint")
    candidate_docs = docs.select(document_key(), "doc_id", "text").join(
        candidates, "key"
    )
    chunks = _split_chunks(candidate_docs, chunk_bytes, "fingerprint")
    mismatches = materialize(_mismatched_positions(chunks))
    if not mismatches.isEmpty():
        variants = _resolve_hash_collisions(
            skew_join(chunks, mismatches, ["fingerprint", "place"], "left_semi")
        )
        fingerprints = materialize(fingerprints.join(variants, "key", "left"))
        grouped = _with_group_stats(fingerprints, ["fingerprint", "variant"])

    is_canonical = col("key") == col("keeper")
    keep_id = col("keeper.doc_id").alias("keep_id")
    return grouped.select("key", keep_id, "group_size", is_canonical.alias("kept"))


def _with_group_stats(fingerprints: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add each group's canonical key (``keeper``), number of ``documents`` and ``group_size``."""
    sort_key = struct(-col("n_chars"), col("key.doc_id").isNull(), "key")
    group_stats = fingerprints.groupBy(*group_keys).agg(
        F.min(sort_key)["key"].alias("keeper"),
        F.count("*").alias("documents"),
        F.sum("rows").alias("group_size"),
    )
    return salted_join(
        fingerprints, materialize(group_stats), group_keys, "documents", ["key"]
    )


def _mismatched_positions(chunks: DataFrame) -> DataFrame:
    """Find the chunk offsets at which documents with the same fingerprint differ.

    Chunks are deduplicated by their bytes with map-side partial aggregation. No document is held
    in memory in full, and each task shuffles one copy of a chunk regardless of group size.
    """
    distinct_chunks = chunks.select("fingerprint", "place", "chunk").distinct()
    return (
        distinct_chunks.groupBy("fingerprint", "place")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _resolve_hash_collisions(mismatched_chunks: DataFrame) -> DataFrame:
    """Build a ``variant`` per ``key`` that lists a representative key for each mismatched chunk."""
    join_keys = ["fingerprint", "place", "chunk"]
    chunks = materialize(mismatched_chunks)
    representatives = chunks.groupBy(*join_keys).agg(F.min("key").alias("witness"))
    variant = array_sort(collect_set(struct("place", "witness"))).alias("variant")
    return skew_join(chunks, representatives, join_keys).groupBy("key").agg(variant)
