"""Near-duplicate detection: cluster documents by the Hamming distance of their SimHash values."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from duebook.llm.arrays import text_udf
from duebook.llm.documents import (
    document_key,
    text_or_empty,
    join_document_results,
    exclude_documents,
)
from duebook.llm.hamming import BITS, find_hamming_edges
from duebook.operators.graphs import connected_components
from duebook.operators.joins import salted_join
from duebook.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all the words of a shorter text. Shingles are hashed
    with XXH64 and are not deduplicated. Null text and text without words have fingerprint 0.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
            )
            num_shingles += len(batch)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            map(fingerprint_text, texts.cast(pa.large_binary()).to_pylist())
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return text_udf(fingerprint_batch, "long")(text)


def mark_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``kept`` columns to every row of ``docs``.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits.
    In each connected component, the document with the smallest id (nulls last) is kept and
    provides the component id. Texts without words get no special handling, and duplicate rows
    get the same result.
    """
    return join_document_results(
        docs, _find_near_duplicates(docs, shingle_words, max_distance)
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``mark_near_copies`` component, keeping the smallest id."""
    duplicates = _find_near_duplicates(docs, shingle_words, max_distance).filter(
        ~col("kept")
    )
    return exclude_documents(docs, duplicates, once=True)


def _find_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(document_key(), fingerprint).distinct())

    # Group by fingerprint so each is searched only once, however many documents share it.
    sort_key = struct(col("key.doc_id").isNull().alias("is_unnamed"), "key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("documents")
        )
    )
    edges = find_hamming_edges(fingerprints, max_distance)
    nodes = connected_components(
        edges.select(*(col(endpoint).cast("string") for endpoint in "ab"))
    )
    nodes = nodes.select(col("node").cast("long").alias("fingerprint"), "component")
    nodes = materialize(nodes.join(fingerprints, "fingerprint"))
    components = materialize(
        nodes.groupBy("component").agg(
            F.min("first").alias("leader"), count("*").alias("size")
        )
    )
    representatives = salted_join(
        nodes, components, ["component"], "size", ["fingerprint"]
    )
    canonical_keys = fingerprints.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    ).select(
        "fingerprint", "documents", coalesce("leader", "first")["key"].alias("keeper")
    )
    return salted_join(
        hashed_docs, materialize(canonical_keys), ["fingerprint"], "documents", ["key"]
    ).select(
        "key",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )
