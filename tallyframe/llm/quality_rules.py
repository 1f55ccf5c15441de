"""Check text quality against per-language reference distributions, using only built-in Spark functions.

Two histograms are compared by Jensen-Shannon distance: character classes, and the language's most common words plus one
bin for all others. Sampling noise inflates the distance for short texts, so the threshold is raised by the divergence
expected at the text's length, and the check is skipped below a minimum length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyframe.llm.text import (
    has_word,
    let,
    split_lines,
    null_to_empty,
    total,
    normalize_whitespace,
    words,
)
from tallyframe.operators.joins import join_lookup, null_safe_join
from tallyframe.runtime import materialize_to_parquet

SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 5
# Character class order: whitespace, lowercase and caseless letters, the rare classes, then all other characters.
_WHITE_SPACE = r"\x20\x09-\x0D"
_SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\"()\-", r"!?", SYMBOLS)
_SHARE_STEPS = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. Distances range from 0 to 1 and require a language with ``min_reference_words``."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    class_guard_chars: int = 100
    word_guard_words: int = 50
    min_reference_words: int = 2000


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between counts and a reference distribution; null if either is empty."""

    def compute_divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
                for prob in (p, q)
            )
            / 2
        )

    def compute_distance(total_count: Column) -> Column:
        terms = zip_with(
            counts,
            reference,
            lambda count, prob: compute_divergence(count / total_count, prob),
        )
        return when(
            (total_count > 0) & reference.isNotNull(),
            sqrt(greatest(total(terms, "double"), lit(0.0))),
        )

    return let(total(counts), compute_distance)


def _count_char_classes(text: Column) -> Column:
    """Count characters per class. The two largest classes are removed first so that later regexes scan less text."""

    def remove_chars(source: Column, char_class: str) -> Column:
        return regexp_replace(source, f"[{char_class}]+", "")

    def build_histogram(remaining: Column) -> Column:
        n_whitespace = octet_length(text) - octet_length(
            replace(normalize_whitespace(text), lit(" "))
        )
        rare_counts = [
            length(remaining) - length(remove_chars(remaining, char_class))
            for char_class in _RARE_CHAR_CLASSES
        ]
        n_other = length(remove_chars(remaining, "".join(_RARE_CHAR_CLASSES)))
        return let(
            n_whitespace,
            lambda n_spaces: array(
                n_spaces,
                length(text) - n_spaces - length(remaining),
                *rare_counts,
                n_other,
            ),
        )

    return let(
        remove_chars(remove_chars(text, "a-z "), _WHITE_SPACE + _SMALL_LETTERS),
        build_histogram,
    )


def _count_common_words(
    hashes: Column, common_words: Column, max_common_words: int
) -> Column:
    """Count each common word in ``hashes``. The loop is unrolled because Spark codegen does not compile lambdas."""
    non_match_counts = (
        size(array_remove(hashes, xxhash64(get(common_words, i))))
        for i in range(max_common_words)
    )
    return F.slice(
        array(*(size(hashes) - count for count in non_match_counts)),
        1,
        array_size(common_words),
    )


def _window_hashes(hashes: Column, width: int = 1) -> Column:
    """Combine hashes of ``width``-word n-grams into hashes of ``REPEAT_WINDOW``-word n-grams by repeated doubling."""
    step = min(width, REPEAT_WINDOW - width)
    if step == 0:
        return hashes

    def extend_ngrams(ngram_hashes: Column) -> Column:
        left, right = (
            F.slice(ngram_hashes, start, size(ngram_hashes) - step)
            for start in (1, step + 1)
        )
        return zip_with(
            left,
            right,
            lambda left_hash, right_hash: left_hash.bitwiseXOR(
                shiftleft(right_hash, width)
            ),
        )

    return _window_hashes(let(hashes, extend_ngrams), width + step)


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort only runs for texts that contain a duplicate."""

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count_from_sorted_ngrams(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return let(
            sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_covered_words,
        )

    indexed_ngrams = transform(
        ngram_hashes,
        lambda ngram_hash, i: struct(ngram_hash.alias("window"), i.alias("start")),
    )
    has_duplicates = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
    return when(
        has_duplicates, let(sort_array(indexed_ngrams), count_from_sorted_ngrams)
    ).otherwise(0)


def _find_common_words(docs: DataFrame, common_words: int) -> DataFrame:
    word_counts = materialize_to_parquet(
        docs.select("lang", explode(words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = word_counts.withColumn("place", rank).filter(
        col("place") <= common_words
    )
    top_words_by_lang = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("place", "word", "count"))).alias("top")
    )
    total_words = col("reference_words")
    top_counts = col("top.count")
    word_freqs = transform(
        array_append(top_counts, total_words - total(top_counts)),
        lambda count: count / total_words,
    )
    return null_safe_join(
        top_words_by_lang,
        word_counts.groupBy("lang").agg(F.sum("count").alias("reference_words")),
        ["lang"],
    ).select(
        "lang",
        total_words,
        col("top.word").alias("common_words"),
        word_freqs.alias("word_shares"),
    )


def _median_char_class_shares(docs: DataFrame) -> DataFrame:
    """Compute each class's median share across documents. Unlike a pooled count, the median is robust to outliers."""
    class_counts = posexplode(_count_char_classes(col("text"))).alias("class", "own")
    class_window = Window.partitionBy("lang", "class")
    median_sum = total(col("steps"), "double")
    return (
        docs.filter(col("text") != "")
        .select("lang", "text", length("text").alias("chars"))
        .select("lang", "chars", class_counts)
        .groupBy(
            "lang",
            "class",
            F.round(col("own") / col("chars") * _SHARE_STEPS).alias("step"),
        )
        .count()
        .withColumn(
            "past_middle",
            2 * F.sum("count").over(class_window.orderBy("step"))
            >= F.sum("count").over(class_window),
        )
        .filter("past_middle")
        .groupBy("lang", "class")
        .agg(F.min("step").alias("step"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("class", "step")))["step"].alias("steps"))
        .select(
            "lang",
            when(
                median_sum > 0, transform("steps", lambda median: median / median_sum)
            ).alias("class_shares"),
        )
    )


def build_language_references(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """Build per-language reference distributions from (text, lang) rows, treating null as a separate language.

    Returns (lang, reference_words, common_words, word_shares, class_shares). Word frequency ties are broken in
    code point order. Rows are not deduplicated, and languages with no words are omitted.
    """
    return materialize_to_parquet(
        null_safe_join(
            _find_common_words(docs, common_words),
            _median_char_class_shares(docs),
            ["lang"],
        )
    )


def _with_optimizer_barrier(*columns: Column) -> Column:
    """Wrap columns in a generator so that Catalyst does not inline them into every expression that uses them."""
    return inline(array(struct(*columns)))


def _exceeds_distance_limit(
    distance_col: str, threshold: float, n_bins: Column, sample_size: Column
) -> Column:
    expected_divergence = try_divide(n_bins - 1, 8 * math.log(2) * sample_size)
    return coalesce(
        col(distance_col) ** 2 > threshold**2 + 2 * expected_divergence, lit(False)
    )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each (doc_id, text, lang) row, including null and duplicate ids.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` cover the full, untruncated
    text. ``base_failed`` flags texts with too few words (including null and empty texts) or too much repetition. The
    rest are ``kept`` unless ``class_distance`` or ``word_distance`` exceeds its threshold. A distance is null, and
    passes, if the text is too short for that check or the language has too little reference data. Rows with a null
    ``lang`` could be in any language, so only their character class distance is checked.
    """
    text = col("text")
    hashes = col("hashes")
    class_counts = col("classes")
    n_words = col("n_words")
    word_hashes = transform(words(text), lambda word: xxhash64(word))
    parsed = (
        join_lookup(
            docs.select("doc_id", "lang", null_to_empty("text").alias("text")),
            references,
            ["lang"],
        )
        .select(
            "*",
            _with_optimizer_barrier(
                word_hashes.alias("hashes"), _count_char_classes(text).alias("classes")
            ),
        )
        .select(
            "*",
            _with_optimizer_barrier(
                when(size(hashes) > REPEAT_WINDOW, _window_hashes(hashes)).alias(
                    "windows"
                )
            ),
        )
    )
    counts = {
        "n_words": size(hashes),
        "word_chars": total(class_counts) - class_counts[0],
        "n_symbols": class_counts[2 + _RARE_CHAR_CLASSES.index(SYMBOLS)],
        "n_dup_lines": let(
            F.filter(split_lines(text), has_word),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    max_common_words = references.agg(F.max(array_size("common_words"))).first()[0] or 1
    with_counts = parsed.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
        | {"uses": _count_common_words(hashes, col("common_words"), max_common_words)}
    )

    has_reference = col("reference_words") >= thresholds.min_reference_words
    class_distance = jensen_shannon_distance(class_counts, col("class_shares"))
    word_distance = jensen_shannon_distance(
        array_append("uses", n_words - total(col("uses"))), col("word_shares")
    )
    should_check_words = (
        has_reference
        & col("lang").isNotNull()
        & (n_words >= thresholds.word_guard_words)
    )
    distances = _with_optimizer_barrier(
        when(
            has_reference & (total(class_counts) >= thresholds.class_guard_chars),
            class_distance,
        ).alias("class_distance"),
        when(should_check_words, word_distance).alias("word_distance"),
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    class_check_failed = _exceeds_distance_limit(
        "class_distance", thresholds.max_class_distance, size(class_counts), n_words
    )
    word_check_failed = _exceeds_distance_limit(
        "word_distance", thresholds.max_word_distance, size("word_shares"), n_words
    )
    return with_counts.select(
        "doc_id", "classes", "word_shares", *counts, distances
    ).select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        (~(base_failed | class_check_failed | word_check_failed)).alias("kept"),
        "class_distance",
        "word_distance",
    )
