"""Quality filtering: drop documents whose text statistics are outliers for their language and source.

Uses only built-in Spark functions. A *word* is a sequence of characters other than ASCII whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spillway.functions.columns import bind
from spillway.llm.corpus import (
    checkpointed,
    document_key,
    unique_column_name,
    document_text,
    join_annotations,
)
from spillway.llm.robust_fit import (
    chi_square_quantile,
    fit_mcd,
    join_groups,
    squared_distance,
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_LETTERS = r"[\p{L}\p{M}]+"
_REPEAT_WORDS = 8

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# (expression, scale) for each feature, where scale is the variation considered negligible. Log-transformed sizes
# and arcsine-transformed proportions are closer to normally distributed than the raw values.
_STATISTICS = (
    ("ln(word_chars / n_words)", 0.05),
    ("ln(n_words / n_lines)", 0.30),
    ("asin(sqrt(n_letters / word_chars))", 0.08),
    ("asin(sqrt(n_symbols / word_chars))", 0.03),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    ("asin(sqrt(n_repeat_words / n_words))", 0.15),
)


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for the base quality checks and for outlier detection.

    A document fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    percent of its words are in repeated n-grams. `support` is the fraction of a group used to fit its estimate.
    `significance` is the probability of rejecting a document from a normally distributed group. A group needs
    `min_group` distinct feature vectors to get its own estimate. Averages over few words are noisy, so below
    `steady_words` words the distance threshold grows with the standard error.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    significance: float = 1e-6
    min_group: int = 30
    steady_words: int = 50

    def __post_init__(self):
        if min(self.min_words, self.steady_words) < 1:
            raise ValueError("Statistics need at least one word.")


def score_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Compute quality statistics and flags for each `(doc_id, text, lang, source)` row.

    Returns `doc_id`, five counts, `base_failed`, `kept` and `distance`. The counts are `n_words`, `word_chars`
    (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by repeated 8-grams). Documents that pass the base checks get a Mahalanobis
    `distance` from a robust estimate and are kept if it is within the chi-square threshold. Feature vectors are
    deduplicated before fitting, so duplicate documents cannot dominate an estimate.

    Estimates are fitted per language and source. Groups that are too small fall back to the language, then to the
    whole corpus. If the corpus is also too small, the distance is null and the document is kept.
    A null language or source is treated as a regular value, and a null text has no words. Ids do not affect
    scoring, so they may be null or duplicated. Extra columns are ignored, and empty input gives empty output.
    """
    return _compute_quality_flags(docs, rule).select(
        "key.doc_id", *_COUNTS, "base_failed", "kept", "distance"
    )


def filter_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their original columns."""
    rejected = checkpointed(
        _compute_quality_flags(docs, rule)
        .filter("NOT kept")
        .select("key", "kept")
        .distinct()
    )
    flag_col = unique_column_name(docs, "verdict")
    return (
        join_annotations(docs, document_key("lang", "source"), rejected, flag_col)
        .filter(isnull(flag_col))
        .drop(flag_col)
    )


def _compute_quality_flags(docs: DataFrame, rule: QualityRule) -> DataFrame:
    stats = checkpointed(_compute_text_stats(docs))
    base_failed = (col("n_words") < rule.min_words) | (
        100 * col("n_repeat_words") > rule.max_repeat_percent * col("n_words")
    )
    features = array([expr(statistic) / scale for statistic, scale in _STATISTICS])
    stats = stats.withColumns(
        {"base_failed": base_failed, "point": when(~base_failed, features)}
    )
    points = checkpointed(
        stats.filter(~base_failed).select("origin", "point").distinct()
    )

    origin_groups = checkpointed(_map_origins_to_groups(points, rule.min_group))
    n_origins = origin_groups.count()
    exploded = points.select(explode(array(_origin_prefixes())).alias("group"), "point")
    used_groups = origin_groups.select("group", lit(True).alias("in_use")).distinct()
    group_points = checkpointed(
        join_groups(exploded, used_groups, "group", n_origins)
        .filter("in_use")
        .drop("in_use")
    )
    estimates = origin_groups.join(
        fit_mcd(group_points, len(_STATISTICS), rule.support), "group"
    )

    threshold = chi_square_quantile(1 - rule.significance, len(_STATISTICS)) ** 0.5
    scored = join_groups(stats, estimates, "origin", n_origins)
    scored = scored.withColumn("distance", sqrt(squared_distance(len(_STATISTICS))))
    length_factor = sqrt(least(lit(1.0), col("n_words") / rule.steady_words))
    is_inlier = coalesce(col("distance") * length_factor <= threshold, lit(True))
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)


def _origin_prefixes() -> list[Column]:
    """Return a document's group keys from most to least specific: language and source, language, corpus."""
    return [F.slice("origin", 1, length) for length in (2, 1, 0)]


def _map_origins_to_groups(points: DataFrame, min_group_size: int) -> DataFrame:
    """Return `(origin, group)` with each origin's most specific group that is large enough, or null if none is."""
    source_key, language_key, corpus_key = _origin_prefixes()
    origin_sizes = (
        points.groupBy("origin")
        .agg(F.count("*").alias("size"))
        .withColumn("language", language_key)
    )
    language_sizes = origin_sizes.groupBy("language").agg(
        F.sum("size").alias("language_size")
    )
    group_key = (
        when(col("size") >= min_group_size, source_key)
        .when(col("language_size") >= min_group_size, language_key)
        .when(lit(points.count() >= min_group_size), corpus_key)
    )
    return origin_sizes.join(language_sizes, "language").select(
        "origin", group_key.alias("group")
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    def compute_counts(parsed: Column) -> Column:
        word_chars = F.length(array_join(parsed.words, ""))
        counts = {
            "n_words": size(parsed.words),
            "word_chars": word_chars,
            "n_letters": F.length("text") - F.length(parsed.non_letters),
            "n_symbols": regexp_count(parsed.non_letters, lit(_SYMBOL)),
            "n_lines": size(parsed.lines),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": bind(parsed.words, _count_repeated_words),
        }
        return struct(
            [count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    origin = array(col("lang").cast("string"), col("source").cast("string"))
    texts = docs.select(
        document_key("lang", "source").alias("key"),
        origin.alias("origin"),
        document_text().alias("text"),
    )
    parsed = struct(
        regexp_extract_all("text", lit(_WORD), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        regexp_replace("text", _LETTERS, "").alias("non_letters"),
    )
    return texts.select(
        "key", "origin", inline(transform(array(parsed), compute_counts))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check short-circuits most texts. For the rest, the n-grams are sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(0), size(words) - _REPEAT_WORDS)

    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(get(words, start + offset) for offset in range(_REPEAT_WORDS))
        )
        return struct(text.alias("text"), start.alias("start"))

    def hash_ngram_pairs(ngrams: Column, length: int) -> Column:
        """Combine the n-grams of `length` words at each position into hashes of n-grams twice as long."""
        return bind(
            ngrams,
            lambda ngrams: zip_with(
                ngrams, F.slice(ngrams, length + 1, size(ngrams)), _hash_pair
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == get(sorted_ngrams, i - 1).text) | (
                ngram.text == get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(positions: Column) -> Column:
        counts = transform(
            positions,
            lambda start, i: least(lit(_REPEAT_WORDS), get(positions, i + 1) - start),
        )
        return aggregate(counts, lit(0), lambda acc, x: acc + x)

    hashes = hash_ngram_pairs(hash_ngram_pairs(hash_ngram_pairs(words, 1), 2), 4)
    return (
        when(size(words) <= _REPEAT_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words), 0)
        .otherwise(
            bind(
                bind(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered,
            )
        )
    )


def _hash_pair(one: Column, other: Column) -> Column:
    return xxhash64(one, other)
