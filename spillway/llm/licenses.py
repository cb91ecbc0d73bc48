"""Detect license notices by classifying each paragraph and validating the prediction against that family's templates.

A *paragraph* ends at a blank line or at a line break after terminal punctuation, so wrapped notices are not split.
The model is embedded in the query plan as a literal. The scan is a single pass of built-in Spark functions, with no
joins or shuffles.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    concat_ws,
    crc32,
    element_at,
    flatten,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from spillway.functions.columns import bind, with_column_once
from spillway.llm.corpus import document_id, document_text
from spillway.llm.license_model import (
    LicenseModel,
    nested_literal,
    ngrams_of,
    softmax,
    build_template_examples,
    train_license_model,
    split_words,
)
from spillway.llm.license_notices import NONE, RESERVED, TEMPLATES, UNKNOWN

_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return `(doc_id, license, probability, similarity, families, notices)` for each row of `docs`.

    `notices` lists the paragraphs classified as license text, as `(paragraph, family, predicted, probability,
    similarity)`. Similarity is the highest fraction of a template's n-grams found in the paragraph. A prediction is
    confirmed if it meets both the model's threshold and `min_similarity`; otherwise the family is `unknown`.

    `families` lists the confirmed families. `license` is the family of the top-ranked notice, or `none`. License
    grants rank first, then all-rights-reserved, then unknown. Ties are broken by highest probability, then by
    earliest paragraph.

    If `model` is omitted, one is trained on the built-in examples. Null or empty text has no notices. Duplicate rows
    and null ids are scanned normally, extra columns are ignored, and empty input produces empty output.
    """
    model = model or train_license_model(build_template_examples(docs.sparkSession))
    paragraphs = split(document_text(), _PARAGRAPH_BREAK_PATTERN)
    notices = transform(
        paragraphs,
        lambda text, index: _classify_paragraph(
            text, model, templates, min_similarity
        ).withField("paragraph", index),
    )
    scanned = with_column_once(
        docs.select(document_id(), "text"), "notices", array_compact(notices)
    )

    def build_rank_key(notice: Column) -> Column:
        priority = (
            when(notice.family == UNKNOWN, 0)
            .when(notice.family == RESERVED, 1)
            .otherwise(2)
        )
        return struct(
            priority, notice.probability, -notice.paragraph, notice.alias("notice")
        )

    top_notice = array_max(transform("notices", build_rank_key)).notice
    return scanned.select(
        "doc_id",
        coalesce(top_notice.family, lit(NONE)).alias("license"),
        top_notice.probability.alias("probability"),
        top_notice.similarity.alias("similarity"),
        sort_array(array_except("notices.family", lit([UNKNOWN]))).alias("families"),
        "notices",
    )


def _classify_paragraph(
    text: Column,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]],
    min_similarity: float,
) -> Column:
    """Return the license notice struct for a paragraph, or null if it is classified as ordinary text."""

    def evaluate_prediction(words: Column, logits: Column) -> Column:
        predicted = _best_class(logits, model)
        probability = array_max(softmax(logits))

        def build_notice(similarity: Column) -> Column:
            is_confirmed = (probability >= model.threshold) & (
                similarity >= min_similarity
            )
            return struct(
                lit(0).alias("paragraph"),
                when(is_confirmed, predicted).otherwise(UNKNOWN).alias("family"),
                predicted.alias("predicted"),
                probability.alias("probability"),
                similarity.alias("similarity"),
            )

        similarity = bind(
            ngrams_of(words), lambda ngrams: _similarity(ngrams, predicted, templates)
        )
        return when(predicted != NONE, bind(similarity, build_notice))

    return bind(
        split_words(text),
        lambda words: bind(
            _class_logits(words, model),
            lambda logits: evaluate_prediction(words, logits),
        ),
    )


def _class_logits(words: Column, model: LicenseModel) -> Column:
    """Compute one logit per class.

    Every bigram in the vocabulary contains an in-vocabulary word, so bigrams are only generated around those words.
    """
    # Spark map lookups are linear scans, so hash the weights into many small maps.
    buckets = [{} for _ in range(2 * len(model.weights) + 1)]
    for term, weights in model.weights.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weights
    weight_table = nested_literal(buckets, "array<map<string, array<double>>>")

    def get_weights(ngram: Column) -> Column:
        return weight_table[(crc32(ngram.cast("binary")) % len(buckets)).cast("int")][
            ngram
        ]

    def build_word_ngrams(word: Column, index: Column) -> Column:
        prev_word = get(words, index - 1)
        next_word = get(words, index + 1)
        ngrams = array(
            word, concat_ws(" ", prev_word, word), concat_ws(" ", word, next_word)
        )
        return when(get_weights(word).isNotNull(), ngrams)

    ngrams = array_distinct(flatten(array_compact(transform(words, build_word_ngrams))))
    return aggregate(
        array_compact(transform(ngrams, get_weights)),
        nested_literal(model.intercepts, "array<double>"),
        lambda acc, ngram_weights: zip_with(acc, ngram_weights, lambda x, y: x + y),
    )


def _best_class(logits: Column, model: LicenseModel) -> Column:
    return element_at(
        lit(model.classes), array_position(logits, array_max(logits)).cast("int")
    )


def _similarity(
    ngrams: Column, family: Column, templates: Mapping[str, Sequence[str]]
) -> Column:
    def compute_containment(template_ngrams: Column) -> Column:
        return try_divide(
            size(array_intersect(template_ngrams, ngrams)), size(template_ngrams)
        )

    family_templates = nested_literal(dict(templates), "map<string, array<string>>")[
        family
    ]
    return array_max(
        transform(
            family_templates,
            lambda text: bind(bind(split_words(text), ngrams_of), compute_containment),
        )
    )
