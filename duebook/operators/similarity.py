"""Edit-distance similarity self-joins that use blocking to avoid comparing all pairs.

If a text is split into ``max_edits + 1`` segments, at least one appears unchanged at nearly the
same position in any match (the partition lemma of Pass-Join, Li et al., VLDB 2011). Texts are
therefore bucketed by shared segment. Company names often share long suffixes, which would create
oversized buckets; these are split by removing the shared segment and blocking on the remainder.
Buckets are never truncated: one stays large only if all of its texts are similar to each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    when,
    xxhash64,
)

from duebook.operators.joins import skew_join, stack
from duebook.session import get_shuffle_partitions
from duebook.sources.workspace import materialize

# At or above this many texts, splitting a bucket is cheaper than comparing its texts pairwise.
MAX_BUCKET_SIZE = 200

# Records with the same text are salted into slices of this size to spread the join across tasks.
RECORDS_PER_SLICE = 100


def find_similar_texts(
    texts: DataFrame, max_edits: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the unique pairs ``a``, ``b`` of distinct ``text`` values within ``max_edits``.

    ``edit_distance`` counts insertions, deletions and substitutions of code points.
    """
    bucketed = _assign_blocking_buckets(texts, max_edits, max_bucket_size)
    shorter = bucketed.filter("is_pattern").select("bucket", col("text").alias("a"))
    longer = bucketed.select("bucket", "surplus", col("text").alias("b"))
    is_ordered_pair = (col("surplus") > 0) | (col("a") < col("b"))
    distance = when(is_ordered_pair, levenshtein("a", "b", max_edits))
    return (
        shorter.join(longer, "bucket")
        .select("a", "b", distance.alias("edit_distance"))
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def find_similar_records(records: DataFrame, max_edits: int) -> DataFrame:
    """Return the pairs ``holder_a`` < ``holder_b`` whose ``text`` is equal or within ``max_edits``.

    Texts are deduplicated first, so each is searched once however many records share it.
    """
    num_slices = ceil(count("*") / RECORDS_PER_SLICE)
    num_partitions = get_shuffle_partitions(records.sparkSession)
    texts = materialize(
        records.groupBy("text").agg(
            least(num_slices, lit(num_partitions)).alias("slices")
        )
    )
    exact_matches = texts.select(
        col("text").alias("a"), col("text").alias("b"), "slices"
    )
    pairs = stack(
        find_similar_texts(texts, max_edits).join(
            texts.withColumnRenamed("text", "b"), "b"
        ),
        exact_matches.withColumn("edit_distance", lit(0)),
    )
    replicated_left = pairs.join(
        records.select(col("text").alias("a"), "holder"), "a"
    ).withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    salted_right = records.join(texts, "text").select(
        col("text").alias("b"),
        pmod(xxhash64("holder"), col("slices")).alias("slice"),
        col("holder").alias("other"),
    )
    # Repartition explicitly, since adaptive execution cannot predict this join's large fan-out.
    return (
        replicated_left.repartition(num_partitions, "b", "slice")
        .join(salted_right.repartition(num_partitions, "b", "slice"), ["b", "slice"])
        .filter((col("edit_distance") > 0) | (col("holder") < col("other")))
        .select(
            least("holder", "other").alias("holder_a"),
            greatest("holder", "other").alias("holder_b"),
            "edit_distance",
        )
    )


def _assign_blocking_buckets(
    texts: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Assign each ``text`` to every ``bucket`` that may hold a match shorter by ``surplus``.

    Every similar pair shares at least one bucket in which the shorter text has ``is_pattern`` set.
    """
    length_diff = col("surplus")
    candidates = texts.select(
        "text", explode(sequence(lit(0), lit(max_edits))).alias("surplus")
    )
    candidates = candidates.withColumns(
        {
            "bucket": xxhash64(F.length("text") - length_diff),
            "rest": col("text"),
            "is_pattern": length_diff == 0,
        }
    ).filter(F.length("text") >= length_diff)
    needs_split = (col("patterns") >= max_bucket_size) & (
        F.length("rest") - length_diff > max_edits
    )
    final_buckets = []
    while True:
        candidates = _explode_segments(candidates, max_edits)
        shared_buckets = (
            candidates.groupBy("bucket")
            .agg(count_if("is_pattern").alias("patterns"), count("*").alias("size"))
            .filter((col("patterns") > 0) & (col("size") > 1))
        )
        candidates = materialize(
            skew_join(candidates, shared_buckets.drop("size"), ["bucket"])
        )
        final_buckets.append(candidates.filter(~needs_split))
        if candidates.filter(needs_split).isEmpty():
            return stack(*final_buckets)
        # Deduplicate, since a repeated character yields the same segment at several shifts.
        candidates = candidates.filter(needs_split).distinct()


def _explode_segments(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per substring of ``rest`` that could be an unedited segment of the pattern.

    Edits before a segment determine its ``shift``; edits after it account for the remaining length
    difference.
    """
    remainder, length_diff, index, shift = map(
        col, ("rest", "surplus", "index", "shift")
    )
    length = col("length")
    edits_after = max_edits - index
    shifts = sequence(
        greatest(-index, length_diff - edits_after),
        least(index, length_diff + edits_after),
    )
    start, end = (
        ((length - length_diff) * boundary / (max_edits + 1)).cast("int") + shift
        for boundary in (index, index + 1)
    )
    return (
        candidates.withColumn("length", F.length(remainder))
        .withColumn("index", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .filter((start >= 0) & (end <= length))
        .select(
            "text",
            "surplus",
            xxhash64("bucket", index, remainder.substr(start + 1, end - start)).alias(
                "bucket"
            ),
            overlay(remainder, lit(""), start + 1, end - start).alias("rest"),
            (col("is_pattern") & (shift == 0)).alias("is_pattern"),
        )
    )
