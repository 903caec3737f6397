"""Detect licence notices at paragraph level, using only DataFrame operations.

A sparse logistic regression over word unigrams and bigrams classifies each paragraph as a licence
family or ``unknown``, with calibrated probabilities. A prediction is confirmed if the paragraph
also overlaps enough with one of that family's templates. No Python runs on the executors.

The model's n-grams all come from the templates, so the template vocabulary bounds the data that is
collected or broadcast, regardless of corpus size.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.licence_texts import (
    HARD_NEGATIVES,
    LICENCE_NAMES,
    LICENCE_PASSAGES,
    NOTICE_TEMPLATES,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

UNKNOWN = "unknown"

# Split on a blank line or a line break that follows a sentence end. Wrapped lines are not split.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\r?\n))"
_WORD_BREAK = r"[^a-z0-9\xC0-\x{24F}]+"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PARAGRAPH_KEY = [*_DOCUMENT_KEY, "paragraph"]

_NUM_VARIANTS = 6
_WORD_DROPOUT_PERCENT = 12
# N-grams found in more than this fraction of background paragraphs are too common to be useful.
_MAX_BACKGROUND_FREQUENCY = 0.02
_TEMPERATURES = (0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_LOGIT_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier with calibrated ``intercepts`` and ``weights`` (per ``gram`` and family).
    ``templates`` has ``gram``, ``template``, ``family`` and ``size``. Family 0 is ``unknown``.
    """

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame


def fit_licence_model(
    docs: DataFrame,
    names: Mapping[str, Sequence[str]] = LICENCE_NAMES,
    passages: Mapping[str, Sequence[str]] = LICENCE_PASSAGES,
    max_background_paragraphs: int = 2000,
) -> LicenceModel:
    """Train the classifier on each family's ``names`` and ``passages``, augmented by word dropout.

    The ``unknown`` class is trained on hard negatives, single words and up to
    ``max_background_paragraphs`` corpus paragraphs that resemble no template. A quarter of the
    examples is held out to calibrate the temperature and the bias of ``unknown``.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted({*names, *passages})]
    name_examples, passage_examples = (
        [(family, text) for family, texts in source.items() for text in texts]
        for source in (names, passages)
    )
    templates_df = _with_ngrams(
        _build_examples(spark, name_examples + passage_examples)
    )
    templates = templates_df.select("family", "grams").collect()
    background = _sample_background_paragraphs(
        docs, max_background_paragraphs, templates_df
    )
    vocabulary = sorted(
        {gram for row in templates for gram in row.grams}
        - _find_common_ngrams(background)
    )

    notices = [
        (family, notice.format(name))
        for family, name in name_examples
        for notice in NOTICE_TEMPLATES
    ]
    negatives = [
        (UNKNOWN, text)
        for text in HARD_NEGATIVES + [t.format("") for t in NOTICE_TEMPLATES]
    ]
    augmented = _augment_with_word_dropout(
        _build_examples(
            spark, name_examples + notices + 3 * (passage_examples + negatives)
        )
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [str(gram) for gram in vocabulary], "grams", "features", binary=True
    )
    examples = (
        augmented.union(background)
        .union(_build_single_word_negatives(templates_df))
        .select(
            (F.array_position(F.lit(families), F.col("family")) - 1).alias("label"),
            F.col("grams").cast("array<string>"),
            "draw",
        )
    )
    # Sort in a single partition for deterministic training; there are only a few thousand examples.
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw")
    intercepts, weights = _train_classifier(
        materialize(encoder.transform(sorted_examples))
    )

    template_rows = []
    for template_id, (family, grams) in enumerate(templates):
        vocab_grams = set(grams).intersection(vocabulary)
        template_rows += [
            (gram, template_id, family, len(vocab_grams))
            for gram in sorted(vocab_grams)
        ]
    template_schema = {
        "gram": "bigint",
        "template": "int",
        "family": "string",
        "size": "int",
    }
    weight_schema = {"gram": "bigint", "weights": "array<double>"}
    return LicenceModel(
        families,
        intercepts,
        materialize(_table(spark, list(zip(vocabulary, weights)), weight_schema)),
        materialize(_table(spark, template_rows, template_schema)),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id``, most likely ``family``, sorted ``families`` and ``findings``.

    A finding is a ``paragraph`` (zero-based index) classified as a ``family`` with a probability of
    at least ``min_probability``. It is ``confirmed`` if its ``similarity``, the largest fraction of
    a template's n-grams that it contains, is at least ``min_similarity``. Only confirmed findings
    count towards ``families``; if there are none, as for null or empty text, ``family`` is
    ``unknown``. Ties between families are broken alphabetically.

    Rows with a duplicate or null id are each classified by their own text. Other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    keyed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    known_ngrams = _explode_paragraph_ngrams(keyed_docs).join(
        F.broadcast(model.weights), "gram", "semi"
    )
    known_ngrams = materialize(known_ngrams.distinct())

    predictions = _classify_paragraphs(known_ngrams, model).filter(
        F.col("probability") >= min_probability
    )
    similarities = (
        known_ngrams.join(F.broadcast(model.templates), "gram")
        .groupBy(*_PARAGRAPH_KEY, "family", "template")
        .agg((F.count("*") / F.max("size")).alias("share"))
        .groupBy(*_PARAGRAPH_KEY, "family")
        .agg(F.max("share").alias("share"))
    )
    similarity = F.zeroifnull("share").alias("similarity")
    confirmed = (similarity >= min_similarity).alias("confirmed")
    finding = F.struct("paragraph", "family", "probability", similarity, confirmed)
    findings = (
        lookup(predictions, similarities, [*_PARAGRAPH_KEY, "family"], nulls_match=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    confirmed_findings = "filter(findings, found -> found.confirmed)"
    top_finding = f"array_min(transform({confirmed_findings}, found -> struct(-found.probability, found.family)))"
    return (
        lookup(keyed_docs.drop("text"), findings, _DOCUMENT_KEY, nulls_match=True)
        .withColumn("findings", F.coalesce("findings", F.array()))
        .selectExpr(
            "doc_id",
            f"coalesce({top_finding}.family, '{UNKNOWN}') AS family",
            f"sort_array(array_distinct({confirmed_findings}.family)) AS families",
            "findings",
        )
    )


def _classify_paragraphs(known_ngrams: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict each paragraph's ``family`` and ``probability``, dropping ``unknown`` predictions."""
    logit_exprs = [
        f"{bias!r}D + sum(weights[{i}])" for i, bias in enumerate(model.intercepts)
    ]
    scored = (
        known_ngrams.join(F.broadcast(model.weights), "gram")
        .groupBy(*_PARAGRAPH_KEY)
        .agg(F.expr(f"array({', '.join(logit_exprs)}) AS logits"))
        .withColumn("best", F.array_max("logits"))
        .filter("best > logits[0]")
    )
    family = F.element_at(
        F.lit(model.families), F.expr("int(array_position(logits, best))")
    )
    softmax_denominator = F.expr(
        "aggregate(logits, 0D, (total, logit) -> total + exp(logit - best))"
    )
    return scored.select(
        *_PARAGRAPH_KEY,
        family.alias("family"),
        F.round(1 / softmax_denominator, 9).alias("probability"),
    )


def _words(text: Column | str) -> Column:
    return F.split(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), _WORD_BREAK
    )


def _ngram_hashes_at(word: Column, place: Column) -> Column:
    """Hash the unigram and bigram at index ``place`` of ``words``; they match at the last word."""
    next_word = F.get("words", place + 1)
    return F.array(F.xxhash64(word), F.xxhash64(word, next_word))


def _explode_paragraph_ngrams(keyed_docs: DataFrame) -> DataFrame:
    """Explode to one row per n-gram, using codegen. Outer explodes avoid running a split twice."""
    paragraphs = F.posexplode_outer(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    grams = F.explode_outer(_ngram_hashes_at(F.col("word"), F.col("place"))).alias(
        "gram"
    )
    return (
        keyed_docs.select(*_DOCUMENT_KEY, paragraphs)
        .select(*_PARAGRAPH_KEY, _words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select(*_PARAGRAPH_KEY, grams)
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    grams = F.array_distinct(F.flatten(F.transform("words", _ngram_hashes_at)))
    return df.withColumn("words", F.array_remove("words", "")).withColumn(
        "grams", grams
    )


def _build_examples(
    spark: SparkSession, labelled_texts: list[tuple[str, str]]
) -> DataFrame:
    rows = [(i, family, text) for i, (family, text) in enumerate(labelled_texts)]
    df = _table(spark, rows, {"number": "int", "family": "string", "text": "string"})
    return df.withColumn("words", _words("text"))


def _augment_with_word_dropout(examples: DataFrame) -> DataFrame:
    """Return each original example plus several variants with some words dropped."""
    retained_words = F.expr(
        "filter(words, (word, place) ->"
        f" variant = 0 OR pmod(xxhash64(number, variant, place), 100) >= {_WORD_DROPOUT_PERCENT})"
    )
    variants = examples.selectExpr(
        "*", f"explode(sequence(0, {_NUM_VARIANTS - 1})) AS variant"
    )
    return _with_ngrams(variants.withColumn("words", retained_words)).select(
        "family", "grams", F.xxhash64("number", "variant").alias("draw")
    )


def _build_single_word_negatives(templates: DataFrame) -> DataFrame:
    """Build ``unknown`` examples from single template words, excluding one-word templates."""
    single_words = (
        templates.select(
            F.explode("words").alias("word"), F.size("words").alias("among")
        )
        .groupBy(F.array("word").alias("words"))
        .agg(F.min("among").alias("among"))
        .filter("among > 1")
        .selectExpr("words", "explode(sequence(0, 2)) AS variant")
    )
    return _with_ngrams(single_words).select(
        F.lit(UNKNOWN), "grams", F.xxhash64("words", "variant")
    )


def _sample_background_paragraphs(
    docs: DataFrame, limit: int, templates: DataFrame
) -> DataFrame:
    """Sample one paragraph each from up to ``limit`` documents and return its template n-grams.

    Paragraphs containing more than half of a template are excluded, as they may be real notices.
    """
    sample_hash = F.xxhash64("doc_id")
    paragraphs = F.split("text", _PARAGRAPH_BREAK)
    sampled_paragraph = F.get(paragraphs, F.pmod(F.hash("doc_id"), F.size(paragraphs)))
    sampled = (
        docs.filter(
            F.isnotnull("text")
            & (sample_hash / 2.0**64 + 0.5 <= 2 * limit / max(docs.count(), 1))
        )
        .groupBy(sample_hash.alias("draw"))
        .agg(F.min(sampled_paragraph).alias("text"))
        .orderBy("draw")
        .limit(limit)
    )
    template_ngrams = templates.select(
        "number", F.size("grams").alias("size"), F.explode("grams")
    )
    return materialize(
        _with_ngrams(sampled.withColumn("words", _words("text")))
        .select("draw", F.explode_outer("grams"))
        .join(F.broadcast(template_ngrams), "col", "left")
        .groupBy("draw", "number", "size")
        .agg(F.expr("collect_list(col) FILTER (WHERE number IS NOT NULL) AS shared"))
        .groupBy("draw")
        .agg(
            F.expr("array_distinct(flatten(collect_list(shared))) AS grams"),
            F.expr("count_if(2 * size(shared) > size) AS resemblances"),
        )
        .filter("resemblances = 0")
        .select(F.lit(UNKNOWN).alias("family"), "grams", "draw")
    )


def _find_common_ngrams(background: DataFrame) -> set[int]:
    paragraphs = [row.grams for row in background.collect()]
    counts = Counter(gram for grams in paragraphs for gram in grams)
    max_count = max(_MAX_BACKGROUND_FREQUENCY * len(paragraphs), 10)
    return {gram for gram, count in counts.items() if count > max_count}


def _train_classifier(examples: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Fit the classifier and return its calibrated intercepts and per-n-gram weights."""
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=30,
        regParam=2e-4,
        elasticNetParam=0.25,
        standardization=False,
    )
    is_holdout = F.pmod("draw", 4) == 0
    model = estimator.fit(examples.filter(~is_holdout))
    logits = "transform(raw, (logit, family) -> logit / temperature + if(family = 0, shift, 0))"
    loss = "ln(aggregate(logits, 0D, (total, logit) -> total + exp(logit))) - logits[label]"
    temperature, unknown_offset, _ = (
        model.transform(examples.filter(is_holdout))
        .select("label", vector_to_array(F.col("rawPrediction")).alias("raw"))
        .withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(_UNKNOWN_LOGIT_OFFSETS))))
        .withColumn("logits", F.expr(logits))
        .groupBy("temperature", "shift")
        .agg(F.avg(F.expr(loss)).alias("loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    unknown_bias, *family_biases = (
        model.interceptVector.toArray() / temperature
    ).tolist()
    return [unknown_bias + unknown_offset, *family_biases], (
        model.coefficientMatrix.toArray().T / temperature
    ).tolist()


def _table(spark: SparkSession, rows: list[tuple], schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame from literal rows, evaluated entirely in the JVM."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    rows_json = F.lit(json.dumps([dict(zip(schema, row)) for row in rows]))
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.inline(F.from_json(rows_json, f"array<struct<{fields}>>")))
