"""Train the license classifier: multinomial logistic regression on paragraph unigrams and bigrams.

The classes are the license families, plus `none` for ordinary text and `unknown` for any other terms.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    concat_ws,
    exp,
    explode,
    flatten,
    from_json,
    get,
    lit,
    log,
    lower,
    pmod,
    replace,
    split,
    transform,
    when,
    xxhash64,
)

from spillway.functions.columns import bind
from spillway.llm.corpus import checkpointed
from spillway.llm.license_notices import (
    NONE,
    ORDINARY_PROSE,
    OTHER_TERMS,
    RESERVED,
    TEMPLATES,
    UNKNOWN,
)

# N-grams consisting only of these words are excluded from the features.
_STOP_WORDS = "a an and any are as at be by for in into is it may not of on or that the this to under with you your".split()

_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_THRESHOLDS = tuple(percent / 100 for percent in range(50, 100, 5))
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class LicenseModel:
    """Linear model with a calibrated logit per class. Predicting a family requires a probability >= `threshold`."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    threshold: float
    held_out_accuracy: float


def split_words(text: Column) -> Column:
    return split(
        replace(lower(text), lit("licence"), lit("license")), r"[^\p{L}\p{N}]+"
    )


def ngrams_of(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those consisting only of stop words."""

    def ngrams_at(word: Column, index: Column) -> Column:
        next_word = get(words, index + 1)
        is_content = ~word.isin(_STOP_WORDS)
        keep_bigram = (
            (word != "")
            & (next_word != "")
            & (is_content | ~next_word.isin(_STOP_WORDS))
        )
        return array(
            when(is_content & (word != ""), word),
            when(keep_bigram, concat_ws(" ", word, next_word)),
        )

    return array_distinct(array_compact(flatten(transform(words, ngrams_at))))


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def softmax(scores: Column) -> Column:
    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    exps = bind(
        array_max(scores),
        lambda max_score: transform(scores, lambda score: exp(score - max_score)),
    )
    return bind(
        exps,
        lambda exps: bind(
            array_sum(exps), lambda total: transform(exps, lambda x: x / total)
        ),
    )


def build_template_examples(spark: SparkSession, num_variants: int = 30) -> DataFrame:
    """Generate `(text, label, fold)` rows: `num_variants` noisy variants per template, plus heavily masked negatives.

    Variants have up to 25% of their words replaced with noise, and some are prefixed with a copyright line.
    Each variant of a license family gets its own fold. Other terms and prose use one fold per source text, so
    calibration includes unseen wording.
    """
    labeled_texts = [
        (text, family) for family, texts in TEMPLATES.items() for text in texts
    ]
    labeled_texts += [(text, UNKNOWN) for text in OTHER_TERMS] + [
        (text, NONE) for text in ORDINARY_PROSE
    ]
    df = spark.range(num_variants, numPartitions=1).withColumn(
        "seed", explode(nested_literal(labeled_texts, "array<array<string>>"))
    )
    variant = col("id")
    source = col("seed")[0]
    label = col("seed")[1]

    def add_noise(noise_percent: Column, step: int = 1) -> Column:
        def mask_word(word: Column, index: Column) -> Column:
            noise = xxhash64(source, variant, index)
            is_masked = (pmod(noise, lit(100)) < noise_percent) | (
                (index + variant) % step != 0
            )
            return when(is_masked, F.hex(noise)).otherwise(word)

        return array_join(transform(split_words(source), mask_word), " ")

    copyright_prefix = when(
        (variant % 5 == 4) & (label != NONE),
        f"Copyright 2020. {TEMPLATES[RESERVED][0]}",
    )
    fold = when(label.isin(NONE, UNKNOWN), source).otherwise(
        concat_ws(" ", source, variant)
    )
    augmented = df.select(
        concat_ws(" ", copyright_prefix, add_noise(variant % 6 * 5)), label, fold
    )
    negatives = df.filter(variant < 8).select(
        add_noise(lit(25), step=4), lit(NONE), concat_ws(" ", variant, source)
    )
    return augmented.union(negatives).toDF("text", "label", "fold")


def train_license_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    target_precision: float = 0.98,
) -> LicenseModel:
    """Train on at most `max_examples` `(text, label, fold)` rows, holding out a fifth of the folds for calibration.

    Selects the temperature that minimizes holdout log loss, and the lowest threshold at which holdout license
    family predictions reach `target_precision`. Family predictions below the threshold are treated as `unknown`.
    """
    sample = (
        examples.dropna(subset=["text", "label"])
        .orderBy(xxhash64("text"), "label")
        .limit(max_examples)
    )
    is_holdout = pmod(xxhash64("fold"), lit(_HOLDOUT_MODULUS)) == 0
    ngrams = bind(split_words(col("text")), ngrams_of)
    sample = checkpointed(
        sample.select("label", is_holdout.alias("held_out"), ngrams.alias("ngrams"))
    )
    classes = sorted(sample.agg(collect_set("label")).first()[0])
    sample = sample.withColumn(
        "target", (array_position(lit(classes), col("label")) - 1).cast("int")
    )

    train_df = sample.filter("NOT held_out")
    vectorizer = CountVectorizer(
        inputCol="ngrams",
        outputCol="features",
        vocabSize=max_features,
        minDF=3,
        binary=True,
    )
    vectorizer_model = vectorizer.fit(train_df)
    lr_model = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    ).fit(vectorizer_model.transform(train_df))

    scored_df = lr_model.transform(
        vectorizer_model.transform(sample.filter("held_out"))
    )
    scored_df = scored_df.select(
        "target", vector_to_array("rawPrediction").alias("scores")
    )
    temperature, threshold, accuracy = _calibrate(scored_df, classes, target_precision)
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).round(3).tolist()
    intercepts = (lr_model.interceptVector.toArray() / temperature).round(3).tolist()
    return LicenseModel(
        classes,
        intercepts,
        dict(zip(vectorizer_model.vocabulary, weights)),
        threshold,
        accuracy,
    )


def _calibrate(
    scored_df: DataFrame, classes: list[str], target_precision: float
) -> tuple[float, float, float]:
    grid_df = scored_df.withColumn("temperature", explode(lit(list(_TEMPERATURES))))
    scaled_logits = transform("scores", lambda score: score / col("temperature"))
    grid_df = grid_df.withColumn("chances", bind(scaled_logits, softmax))
    max_prob = array_max("chances")
    predicted_class = array_position("chances", max_prob) - 1
    is_correct = (predicted_class == col("target")).cast("double")
    is_family = ~predicted_class.isin(
        [index for index, name in enumerate(classes) if name in (NONE, UNKNOWN)]
    )
    metrics = grid_df.groupBy("temperature").agg(
        avg(-log(col("chances")[col("target")] + 1e-12)).alias("loss"),
        avg(is_correct).alias("accuracy"),
        array(
            [avg(when(is_family & (max_prob >= t), is_correct)) for t in _THRESHOLDS]
        ).alias("precisions"),
    )
    best = metrics.orderBy("loss").first()
    if best is None:
        raise ValueError("Too few folds to hold any examples out.")
    valid_thresholds = (
        t
        for t, precision in zip(_THRESHOLDS, best.precisions)
        if (precision or 0) >= target_precision
    )
    return best.temperature, next(valid_thresholds, _THRESHOLDS[-1]), best.accuracy
