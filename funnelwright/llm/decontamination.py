"""Benchmark decontamination: find test items in training texts and remove the matching spans or documents.

The benchmark's normalised word n-grams are broadcast as a hash set. Each document's n-grams are looked up in the set
during the scan, and candidate matches are verified by exact comparison. Only matches are shuffled, and only built-in
Spark SQL functions are used.

Many items may share a passage, such as an instruction. Each match therefore references the set of items containing
its n-gram rather than individual items, and item ids are resolved once per distinct combination of sets.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z is lowercased.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from funnelwright.functions.columns import unique_column_name
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, skew_inner_join, lookup
from funnelwright.storage.scratch import ScratchDir, materialize

MAX_BROADCAST_BYTES = 128 << 20
# List the characters individually so that Java compiles them to a lookup table, ten times faster than range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = rf"[^{_SEPARATORS}]+"
# Bytes per n-gram in the broadcast hash set, and per-row overhead (excluding the text) in the verification table.
_BYTES_PER_HASH, _BYTES_PER_WORDING = 16, 160
_MAX_MEAN_BUCKET_SIZE = 32
_MEMORY_PER_JSON_BYTE = 4
# Truncate first-word hashes to 16 bits to bound their lookup table, regardless of the benchmark's vocabulary size.
_FIRST_WORD_HASH_MASK = (1 << 16) - 1


def tokenize_words(text: Column | str) -> Column:
    """Split text into normalised words. Null text gives an empty array."""
    text = coalesce(text, lit(""))
    # Both branches change only A-Z, but ``lower`` is several times faster.
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _hash_first_word(word: Column | str) -> Column:
    return xxhash64(word).bitwiseAND(_FIRST_WORD_HASH_MASK)


def build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams as ``wording``. Shorter items give one n-gram unless they have no words."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        tokenize_words("text").alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, ngram_size))
    )
    return (
        items.filter(size("words") > 0)
        .select("item", explode(ngrams).alias("wording"))
        .distinct()
    )


def _distinct_ngrams(item_ngrams: DataFrame) -> DataFrame:
    """Deduplicate n-grams by ``wording``. ``holders`` is a 128-bit hash of the set of items containing each one."""
    hashes = [F.hex(bit_xor(xxhash64(lit(seed), "item"))) for seed in range(2)]
    ngrams = item_ngrams.groupBy("wording").agg(
        concat_ws("-", *hashes).alias("holders")
    )
    words = split("wording", " ")
    return ngrams.withColumns(
        {
            "length": size(words),
            "opening": _hash_first_word(words[0]),
            "hash": xxhash64(words),
        }
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that handles null or duplicate ids. Including the id avoids skew from duplicate texts."""
    return struct(xxhash64(id_column).alias("id"), xxhash64(text_column).alias("text"))


def _find_candidate_matches(
    tokenized: DataFrame, ngrams: DataFrame, num_ngrams: int
) -> DataFrame:
    """Return ``(document, start, wording)`` for each n-gram hash match. ``num_ngrams`` may be approximate.

    The hash set is broadcast as short arrays, because one row per hash would use five times the memory.
    """
    prefixes = ngrams.select("opening", "length").distinct()
    bucket = col("hash").bitwiseAND(
        (1 << (num_ngrams // _MAX_MEAN_BUCKET_SIZE).bit_length()) - 1
    )
    buckets = ngrams.groupBy(bucket.alias("bucket")).agg(
        collect_list("hash").alias("hashes")
    )
    # posexplode_outer stops the optimiser from inferring a non-empty filter, which would tokenize each text twice.
    tokens = tokenized.select(
        "document", "words", posexplode_outer("words").alias("start", "word")
    )
    prefix_matches = tokens.withColumn("opening", _hash_first_word("word")).join(
        broadcast(prefixes), "opening"
    )
    ngram = F.slice("words", col("start") + 1, col("length"))
    is_hash_match = (bucket == col("bucket")) & array_contains("hashes", col("hash"))
    candidates = prefix_matches.withColumn("hash", xxhash64(ngram)).join(
        broadcast(buckets), is_hash_match
    )
    return candidates.select(
        "document", "start", concat_ws(" ", ngram).alias("wording")
    )


def _find_exact_matches(
    tokenized: DataFrame,
    ngrams: DataFrame,
    max_broadcast_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the candidates that match an n-gram exactly, with its ``length`` and ``holders``.

    Falls back to a shuffle join if the n-gram texts exceed the broadcast limit. If the hashes alone exceed it, they
    are split into batches that fit, and the corpus is scanned once per batch.
    """
    num_ngrams, text_bytes = ngrams.selectExpr(
        "count(*)", "coalesce(sum(octet_length(wording)), 0)"
    ).first()
    ngram_texts = ngrams.select("wording", "length", "holders")
    if (
        text_bytes + num_ngrams * (_BYTES_PER_HASH + _BYTES_PER_WORDING)
        <= max_broadcast_bytes
    ):
        return _find_candidate_matches(tokenized, ngrams, num_ngrams).join(
            broadcast(ngram_texts), "wording"
        )
    num_batches = math.ceil(num_ngrams * _BYTES_PER_HASH / max_broadcast_bytes)
    batch_id = shiftrightunsigned("hash", 32) % num_batches
    batches = (
        _find_candidate_matches(
            tokenized, ngrams.filter(batch_id == i), num_ngrams // num_batches
        )
        for i in range(num_batches)
    )
    candidates = union_all(
        [
            scratch.materialize(batch, f"candidates-{i}")
            for i, batch in enumerate(batches)
        ]
    )
    return lookup(candidates, ngram_texts, HotKeys.find(candidates, "wording"), "inner")


def _with_benchmark_items(
    contamination: DataFrame,
    item_ngrams: DataFrame,
    ngrams: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Resolve each document's ``holders`` hashes to a sorted ``items`` column of benchmark item ids."""
    contamination = scratch.materialize(
        contamination.withColumn("mix", sha2(array_join("holders", ","), 256)),
        "findings",
    )
    combinations = contamination.select(
        "mix", explode("holders").alias("holders")
    ).distinct()
    representative_ngrams = ngrams.groupBy("holders").agg(
        F.min("wording").alias("wording")
    )
    set_members = lookup(
        item_ngrams,
        representative_ngrams,
        HotKeys.find(item_ngrams, "wording"),
        "inner",
    )
    set_members = scratch.materialize(set_members.select("holders", "item"), "members")
    hot_combinations, *hot_item_sets = HotKeys.find_each(
        (contamination, "mix"), (combinations, "holders"), (set_members, "holders")
    )
    items = sort_array(collect_set("item")).alias("items")
    items_by_combination = (
        skew_inner_join(combinations, set_members, *hot_item_sets)
        .groupBy("mix")
        .agg(items)
    )
    return lookup(
        contamination, items_by_combination, hot_combinations, spread_by=["document"]
    ).drop("mix")


def _find_contamination(
    tokenized: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    max_broadcast_bytes: int,
    list_items: bool,
) -> DataFrame:
    """Return ``n_hit``, ``spans`` and optionally ``items`` for each contaminated ``document``."""
    with ScratchDir(tokenized.sparkSession, "decontamination") as scratch:
        item_ngrams = scratch.materialize(
            build_benchmark_windows(benchmark, ngram_size), "windows"
        )
        ngrams = scratch.materialize(_distinct_ngrams(item_ngrams), "ngrams")
        matches = _find_exact_matches(tokenized, ngrams, max_broadcast_bytes, scratch)
        match_ranges = collect_set(struct("start", "length"))
        word_positions = transform(
            match_ranges, lambda m: sequence(m["start"], m["start"] + m["length"] - 1)
        )
        per_document = matches.groupBy("document").agg(
            sort_array(collect_set("holders")).alias("holders"),
            sort_array(array_distinct(flatten(word_positions))).alias("hit_words"),
        )
        n_hit = size("hit_words").cast("long")
        spans = _collapse_to_spans(col("hit_words"))
        contamination = per_document.select(
            "document", "holders", n_hit.alias("n_hit"), spans.alias("spans")
        )
        if list_items:
            contamination = _with_benchmark_items(
                contamination, item_ngrams, ngrams, scratch
            )
        return materialize(contamination.drop("holders"), "contamination")


def _collapse_to_spans(positions: Column) -> Column:
    """Collapse a sorted array of distinct positions into contiguous half-open ``[start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def _prevent_oversized_broadcast(df: DataFrame, result_col: str) -> DataFrame:
    """Hint a sort-merge join if ``df`` is too large to broadcast. Repeated arrays compress, so it can look small."""
    json_bytes = df.agg(F.sum(octet_length(to_json(result_col)))).first()[0] or 0
    return (
        df
        if json_bytes * _MEMORY_PER_JSON_BYTE <= MAX_BROADCAST_BYTES
        else df.hint("merge")
    )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    list_items: bool = True,
) -> DataFrame:
    """Add or replace columns describing each row's overlap with a benchmark table of ``item_id`` and ``text``.

    ``n_words`` is the word count and ``n_hit`` the number of words covered by matching n-grams. ``spans`` lists their
    zero-based ranges. If ``list_items`` is true, ``items`` lists the matching item ids as sorted strings.

    Null and empty texts have no words in either table. Long texts are scanned in full. Duplicate rows and rows with
    null or duplicate ids are each checked on their own text. An item with a null id counts as contamination but is
    not listed. An empty benchmark marks every row as clean, and empty input produces empty output.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    doc_key = _document_key(id_column, text_column)
    tokenized = documents.select(
        doc_key.alias("document"), tokenize_words(text_column).alias("words")
    )
    key_col = unique_column_name(documents, "document")
    result_col = unique_column_name(documents, "found")
    contamination = _find_contamination(
        tokenized, benchmark, ngram_size, max_broadcast_bytes, list_items
    )
    defaults = {"n_hit": lit(0), "spans": array()} | (
        {"items": array()} if list_items else {}
    )
    contamination = contamination.select(
        col("document").alias(key_col), struct(*defaults).alias(result_col)
    )
    n_words = regexp_count(coalesce(text_column, lit("")), lit(_WORD)).cast("long")
    joined = documents.withColumns({key_col: doc_key, "n_words": n_words}).join(
        _prevent_oversized_broadcast(contamination, result_col), key_col, "left"
    )
    output_columns = {
        name: coalesce(col(result_col)[name], default)
        for name, default in defaults.items()
    }
    return joined.withColumns(output_columns).drop(key_col, result_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    ngram_size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share`` and remove matched spans from the rest.

    The default drops all contaminated documents, and 1 drops none. Spans are removed with their trailing separators.
    Clean rows and all other columns are unchanged. See ``mark_contamination`` for null and duplicate handling.
    """
    wrapped = documents.select(
        struct("*").alias("row"),
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
    )
    marked = mark_contamination(wrapped, benchmark, ngram_size, list_items=False)
    if max_hit_share <= 0:
        return marked.filter("n_hit = 0").select("row.*")
    # Segment 0 is everything before the first word, and segment n + 1 is word n with its trailing separators.
    text = col("row")[text_column]
    segments = regexp_extract_all(
        concat(lit("0 "), text), lit(f"{_WORD}[{_SEPARATORS}]*"), 0
    )
    starts = concat(array(lit(-1)), col("spans.end"))
    ends = concat(col("spans.start"), array(size("pieces") - 1))
    clean_segments = zip_with(
        starts, ends, lambda start, end: F.slice("pieces", start + 2, end - start)
    )
    cleaned = when(col("n_hit") == 0, text).otherwise(
        substr(array_join(flatten(clean_segments), ""), lit(3))
    )
    filtered = marked.filter(col("n_hit") <= max_hit_share * col("n_words"))
    filtered = filtered.withColumn("pieces", when(col("n_hit") > 0, segments))
    return filtered.select(
        col("row").withField(text_column, cleaned).alias("row")
    ).select("row.*")
