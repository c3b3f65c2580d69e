"""Passages of a benchmark in a training corpus, found and removed with built-in functions only.

The benchmark's word n-grams form a hash set. Every window of a document's words is hashed and
looked up in it, and a hit counts once the words themselves are seen to agree. Words are runs of
anything but ASCII punctuation, blanks and control characters, with A to Z in lower case.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.documents import (
    document_key,
    text_or_empty,
    join_document_results,
    exclude_documents,
)
from duebook.llm.expressions import bind
from duebook.operators.joins import salted_join
from duebook.sources.workspace import materialize

WINDOW_WORDS = 13
MAX_WORDS_PER_HIT = 20
BROADCAST_BYTES = 256 << 20

# ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# What an n-gram of an item takes up in a broadcast table besides its text.
_ENTRY_BYTES = 160

# The Bloom filter that stands in for a larger hash set has at most so many cells of 64 bits.
FILTER_CELLS = 1 << 22


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_word_in: int = MAX_WORDS_PER_HIT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Every row of ``docs`` with what it shares with the ``item_id`` and ``text`` of ``benchmark``.

    An item's windows are its runs of ``window_words`` words, or the whole of a shorter item. The
    added columns are ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``hit_spans``
    (their maximal runs, as word numbers from 0 with the end excluded), ``items`` (the ids, as
    sorted strings) and ``contaminated`` (at least ``one_word_in`` so many is hit).

    Null texts have no words. An item without an id hits words but is not listed, and repeated
    items count once. Of a hash set over ``broadcast_bytes``, only a Bloom filter of bounded size is
    broadcast, and the windows that pass it are shuffled to the set; the result is the same.
    """
    found = _compute_contamination(
        docs, benchmark, window_words, one_word_in, broadcast_bytes
    )
    return join_document_results(docs, found)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_word_in: int = MAX_WORDS_PER_HIT,
) -> DataFrame:
    """The rows of ``docs`` that ``mark_contamination`` does not call contaminated, unchanged."""
    found = _compute_contamination(
        docs, benchmark, window_words, one_word_in, BROADCAST_BYTES
    )
    return exclude_documents(
        docs, materialize(found.filter("contaminated").select("key"))
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``mark_contamination``, with every hit word and the separators after it cut from ``text``."""
    spans = col("hit_spans")
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(col("n_words").cast("int")))
    kept = bind(
        regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0),
        lambda words: zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a)),
    )
    lead = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    cut = when(col("n_hit") > 0, concat(lead, array_join(flatten(kept), "")))
    marked = mark_contamination(docs, benchmark, window_words)
    return marked.withColumn("text", cut.otherwise(col("text")))


def _tokenize_words() -> Column:
    folded = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(folded, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _window() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _window_starts() -> Column:
    """Where windows start. A text that is too short for one still has a row, at 0."""
    last = greatest(F.size("words") - col("length"), lit(0))
    return explode(sequence(lit(0), last))


def _build_ngram_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """One row per ``hash``, with the ``ngrams`` that have it, their ``lengths`` and ``bytes``."""
    windows = (
        benchmark.select(col("item_id").cast("string"), _tokenize_words())
        .withColumn("length", least(F.size("words"), lit(window_words)))
        .withColumn("start", _window_starts())
        .filter(col("length") > 0)
    )
    size = octet_length(concat_ws(" ", "item_id", _window())) + _ENTRY_BYTES
    ngrams = windows.groupBy(_window().alias("ngram")).agg(
        collect_set("item_id").alias("items"), F.sum(size).alias("bytes")
    )
    return ngrams.groupBy(xxhash64("ngram").alias("hash")).agg(
        map_from_entries(collect_list(struct(array_join("ngram", " "), "items"))).alias(
            "ngrams"
        ),
        collect_set(F.size("ngram")).alias("lengths"),
        F.sum("bytes").alias("bytes"),
    )


def _lookup_windows(
    docs: DataFrame, hash_set: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Each document's first windows and its hits, with the ``items`` that have those words."""
    lengths, size = hash_set.agg(
        array_distinct(flatten(collect_set("lengths"))), F.sum("bytes")
    ).first()
    windows = (
        docs.select(document_key(), _tokenize_words())
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("length", explode(lit(lengths or [1])))
        .withColumn("start", _window_starts())
        .withColumn("hash", xxhash64(_window()))
    )
    spelled = array_join(_window(), " ")
    entries = hash_set.select("hash", "ngrams")
    if (size or 0) <= broadcast_bytes:
        joined = windows.join(broadcast(entries), "hash", "left")
    else:
        suspects = (
            _apply_bloom_filter(windows, entries)
            .withColumn("spelled", spelled)
            .drop("words")
        )
        joined = _shuffle_join_windows(entries, materialize(suspects))
        spelled = col("spelled")
    items = when(col("ngrams").isNotNull(), try_element_at("ngrams", spelled))
    looked_up = joined.withColumn("items", items)
    return looked_up.filter(col("items").isNotNull() | (col("start") == 0))


def _apply_bloom_filter(windows: DataFrame, entries: DataFrame) -> DataFrame:
    """Each document's first windows, and those that pass a Bloom filter of the ``entries``.

    The low 18 bits of a hash choose three bits of a cell, and the others choose the cell.
    """
    cell = pmod(shiftright("hash", 18), lit(FILTER_CELLS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in (0, 6, 12)
        )
    )
    cells = entries.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    probed = windows.withColumn("cell", cell).join(broadcast(cells), "cell", "left")
    passes = col("bits").bitwiseAND(mask) == mask
    return probed.filter(passes | (col("start") == 0)).drop("cell", "bits")


def _shuffle_join_windows(entries: DataFrame, windows: DataFrame) -> DataFrame:
    """Stored ``windows`` with their entry, if any. A very common passage goes to many tasks."""
    wanted = materialize(windows.groupBy("hash").count().join(entries, "hash", "left"))
    return salted_join(windows, wanted, ["hash"], "count", ["key", "start"])


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    one_word_in: int,
    broadcast_bytes: int,
) -> DataFrame:
    windows = _lookup_windows(
        docs, materialize(_build_ngram_index(benchmark, window_words)), broadcast_bytes
    )
    is_hit = col("items").isNotNull()
    covered = when(is_hit, sequence("start", col("start") + col("length") - 1))
    in_text = when(col("word") < col("n_words"), col("word"))
    gathered = (
        windows.select("key", "n_words", "items", explode_outer(covered).alias("word"))
        .groupBy("key", "n_words")
        .agg(
            sort_array(collect_set(in_text)).alias("hit"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
    )
    hit = col("hit")
    n_hit = F.size("hit").cast("long")
    spans = zip_with(
        F.filter(hit, lambda word, i: ~get(hit, i - 1).eqNullSafe(word - 1)),
        F.filter(hit, lambda word, i: ~get(hit, i + 1).eqNullSafe(word + 1)),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return gathered.select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        "items",
        ((n_hit > 0) & (one_word_in * n_hit >= col("n_words"))).alias("contaminated"),
    )
