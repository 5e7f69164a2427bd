"""Detect licence notices with a trained paragraph classifier. No Python runs on the executors.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's licence family,
or ``unknown``. It is trained on augmented copies of the notices, with negated notices, hard negatives and
background paragraphs labelled as unknown. A temperature and a bias for the unknown class are calibrated
on held-out examples. A prediction is *confirmed* if the paragraph also contains enough of the bigrams
of one of that family's notices, excluding any clause that negates a licence.

A paragraph ends with a line that ends a sentence, or before a blank line or a field such as ``License:``, so
line wrapping within a notice does not matter. Null or empty texts and rows with a null ``doc_id`` produce no
notices. Texts are not truncated. Duplicate rows are deduplicated. Ties go to the family that sorts last.
Other columns are dropped. Empty input gives no rows.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pingloom.llm.frames import (
    deterministic_uniform,
    checkpoint_to_storage,
    checkpoint_with_metrics,
)
from pingloom.llm.licence_notices import (
    LICENSING_VERBS,
    CALIBRATION_EXAMPLES,
    NEGATIONS,
    HARD_NEGATIVES,
    NOTICES,
    SUBJECTS,
)
from pingloom.scratch import release

UNKNOWN = "unknown"
# Broadcast limits for the model weights and for the predicted notices when they are joined back to their text.
MAX_FEATURES = 200_000
MAX_BROADCAST_NOTICES = 1_000_000

_NUM_AUGMENTATIONS = 24
_WORD_DROPOUT = 0.06
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?][\r ]\n)|(?=[ \t\r#*/;-]*+(?:\n|(?:SPDX-[\w-]++|Licen[cs]e):)))"
_LICENSING_VERB_PATTERN = re.compile(
    rf"\b(?:{'|'.join(LICENSING_VERBS)})\b", re.IGNORECASE
)
_NEGATION_PATTERN = re.sub("[ ']", r"\\W+", "|".join(NEGATIONS))
_NEGATED_CLAUSE_PATTERN = rf"(?is)\b(?:{_NEGATION_PATTERN})\W+{_LICENSING_VERB_PATTERN.pattern}.*?(?:[.;]\s|\bbut\b|\z)"
# Weights are fixed-point integers (thousandths), so their sums do not depend on the order of addition.
_SCALE = 1000


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated log odds of each family against ``unknown``: its intercept plus the weights of the n-grams present."""

    notices: Mapping[str, Sequence[str]]
    intercepts: list[float]
    weights: dict[str, list[int]]

    @property
    def families(self) -> list[str]:
        """The families in the order of the intercepts and weights."""
        return sorted(self.notices)


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    background_paragraphs: int = 2_000,
    calibration: Mapping[str, str] = CALIBRATION_EXAMPLES,
) -> LicenceModel:
    """Train on the notices, using at most ``background_paragraphs`` paragraphs of ``docs`` as negative examples.

    ``calibration`` maps held-out texts to their families; a family missing from ``notices`` is treated as unknown.
    """
    spark = docs.sparkSession
    families = sorted(notices)
    labels = {family: label for label, family in enumerate(families, start=1)}
    labelled_texts = [
        (labels[family], text) for family in families for text in notices[family]
    ]
    labelled_texts += [(0, text) for text in hard_negatives]
    labelled_texts += [
        (label, f"{subject} {text}")
        for label, text in labelled_texts
        if _LICENSING_VERB_PATTERN.match(text)
        for subject in SUBJECTS
    ]
    # Negated notices are not augmented, because word dropout could remove the negation.
    rows = [(*example, _NUM_AUGMENTATIONS, False) for example in labelled_texts]
    rows += [
        (0, negated, 0, False)
        for label, text in labelled_texts
        if label
        for negated in _negate_notice(text)
    ]
    rows += [
        (labels.get(family, 0), text, 0, True) for text, family in calibration.items()
    ]
    seed_examples = _literal_table(
        spark, rows, label="int", text="string", distortions="int", held_out="boolean"
    )
    training_seeds = _with_ngrams(
        seed_examples.filter(~col("held_out")), _tokenise("text")
    )
    vocabulary = sorted(
        {ngram for row in training_seeds.collect() for ngram in row.grams}
    )
    if len(vocabulary) > MAX_FEATURES:
        raise ValueError(f"The notices may hold {MAX_FEATURES} n-grams at most")

    copies = seed_examples.withColumn("copy", explode(sequence(lit(0), "distortions")))
    is_original = col("copy") == 0
    augmented_words = F.filter(
        _tokenise("text"),
        lambda _, i: is_original
        | (deterministic_uniform("text", "copy", i) >= _WORD_DROPOUT),
    )
    background = _sample_background(docs, notices, background_paragraphs).selectExpr(
        "*", "0 AS label", "false AS held_out"
    )
    examples = checkpoint_to_storage(
        _with_ngrams(copies, augmented_words)
        .unionByName(
            _with_ngrams(background, _tokenise("text")), allowMissingColumns=True
        )
        .select("label", "grams", "held_out")
        .repartition(1)
        .sortWithinPartitions("label", "grams", "held_out")
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50, tol=1e-4
    )
    classifier = estimator.fit(vectors.filter(~col("held_out")))
    logit_scale, unknown_bias = _calibrate(
        classifier.transform(vectors.filter("held_out"))
    )
    release(examples)

    coefficients = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()
    weights = (
        (_SCALE * logit_scale * (coefficients[1:] - coefficients[0]))
        .round()
        .astype(int)
    )
    return LicenceModel(
        notices,
        (logit_scale * (intercepts[1:] - intercepts[0]) - unknown_bias).tolist(),
        dict(zip(vocabulary, weights.T.tolist())),
    )


def find_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return one row for each paragraph predicted to be a licence notice.

    The columns are ``doc_id``, the zero-based ``paragraph`` index, its ``text``, the ``family`` and its
    ``probability``, the ``similarity`` to the family's closest notice, and ``confirmed``, which is true
    if the similarity is at least ``min_similarity``.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")
    predictions, metrics = checkpoint_with_metrics(
        _classify(texts, model).filter(col("probability") >= min_probability),
        rows=F.count("*"),
    )
    predictions = (
        broadcast(predictions)
        if metrics["rows"] <= MAX_BROADCAST_NOTICES
        else predictions
    )
    paragraphs = (
        texts.withColumn("version", F.hash("text"))
        .join(predictions, ["doc_id", "version"])
        .select(
            "doc_id",
            "paragraph",
            get(_split_paragraphs("text"), "paragraph").alias("text"),
            "family",
            "probability",
        )
        .distinct()
    )
    scored = _with_similarity(
        paragraphs.join(
            broadcast(_build_templates(docs.sparkSession, model.notices)), "family"
        )
    )
    return scored.select(
        *paragraphs.columns,
        "similarity",
        (col("similarity") >= min_similarity).alias("confirmed"),
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each ``doc_id`` with the ``families`` of its confirmed notices and the best match as its ``licence``.

    ``probability`` and ``similarity`` come from the best-matching notice. If no notice is confirmed, they are
    null and the licence is ``unknown``.
    """
    confirmed = find_notices(docs, model).filter("confirmed")
    by_document = confirmed.groupBy("doc_id").agg(
        F.max(struct("similarity", "probability", "family")).alias("best"),
        sort_array(collect_set("family")).alias("families"),
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(by_document, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("licence"),
            *("best.probability", "best.similarity"),
            coalesce("families", array()).alias("families"),
        )
    )


def _classify(texts: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict each paragraph's most likely family, dropping paragraphs where none is more likely than ``unknown``."""
    weight_cols = [f"weight_{i}" for i in range(len(model.families))]
    # Every paragraph also gets an empty sentinel n-gram, whose count is the number of copies of its input row.
    rows = [
        (ngram, *weights)
        for ngram, weights in (model.weights | {"": [0] * len(weight_cols)}).items()
    ]
    weights = _literal_table(
        texts.sparkSession, rows, gram="string", **dict.fromkeys(weight_cols, "int")
    )
    paragraphs = texts.withColumn("version", F.hash("text")).select(
        "doc_id",
        "version",
        posexplode(_split_paragraphs("text")).alias("paragraph", "text"),
    )
    ngrams = _with_ngrams(paragraphs, _tokenise("text")).select(
        "doc_id",
        "version",
        "paragraph",
        explode(array_append("grams", "")).alias("gram"),
    )
    weight_sums = (
        ngrams.join(broadcast(weights), "gram")
        .groupBy("doc_id", "version", "paragraph")
        .agg(
            count_if(col("gram") == "").alias("rows"),
            *(F.sum(name).alias(name) for name in weight_cols),
        )
    )
    log_odds = [
        col(name) / col("rows") / _SCALE + intercept
        for name, intercept in zip(weight_cols, model.intercepts)
    ]
    scored = weight_sums.filter(greatest(lit(0.0), *log_odds) > 0).withColumn(
        "odds", array(*log_odds)
    )
    best = array_max(arrays_zip("odds", lit(model.families).alias("family")))
    softmax_denominator = aggregate(
        "odds",
        exp(-array_max("odds")),
        lambda acc, logit: acc + exp(logit - array_max("odds")),
    )
    return scored.select(
        "doc_id",
        "version",
        "paragraph",
        best["family"].alias("family"),
        (1 / softmax_denominator).alias("probability"),
    )


def _negate_notice(notice: str) -> list[str]:
    """Return one variant per negation, inserted before the first licensing verb, or none if there is no such verb."""
    verb = _LICENSING_VERB_PATTERN.search(notice)
    return (
        [
            f"{notice[: verb.start()]}{negation} {notice[verb.start() :]}"
            for negation in NEGATIONS
        ]
        if verb
        else []
    )


def _sample_background(
    docs: DataFrame, notices: Mapping[str, Sequence[str]], limit: int
) -> DataFrame:
    """Sample one paragraph from each of up to ``limit`` documents, excluding paragraphs that resemble a notice."""
    texts = docs.filter(
        deterministic_uniform("doc_id") < limit / max(docs.count(), 1)
    ).select(_split_paragraphs("text").alias("all"))
    paragraphs = texts.select(
        get("all", pmod(F.hash("all"), size("all"))).alias("text")
    ).dropna()
    bigrams = [
        template
        for row in _build_templates(docs.sparkSession, notices).collect()
        for template in row.templates
    ]
    templates = from_json(lit(json.dumps(bigrams)), "array<array<string>>")
    sample = (
        paragraphs.orderBy(xxhash64("text"))
        .limit(limit)
        .withColumn("templates", templates)
    )
    return _with_similarity(sample).filter(col("similarity") < 0.5).select("text")


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid search for the logit scale and unknown-class bias that minimise log loss on held-out examples."""

    def calibrate_logit(raw_logit: Column, label: Column) -> Column:
        return raw_logit * col("sharpness") + when(label == 0, col("shift")).otherwise(
            0
        )

    trials = (
        held_out.select("label", vector_to_array(col("rawPrediction")).alias("raw"))
        .withColumn(
            "sharpness", explode(lit([2 ** (step / 4) for step in range(-4, 5)]))
        )
        .withColumn("shift", explode(lit([step / 2 for step in range(-6, 7)])))
        .withColumn("logits", transform("raw", calibrate_logit))
    )
    target_logit = get("logits", "label")
    loss = log(
        aggregate(
            "logits", lit(0.0), lambda acc, logit: acc + exp(logit - target_logit)
        )
    )
    losses = trials.groupBy("sharpness", "shift").agg(avg(loss).alias("loss"))
    best = losses.orderBy("loss", "sharpness", "shift").first()
    return (best.sharpness, best.shift) if best else (1.0, 0.0)


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``family``, with the bigrams of each of its notices in ``templates``."""
    notice_texts = _literal_table(
        spark, list(notices.items()), family="string", texts="array<string>"
    )
    return notice_texts.select(
        "family", transform(transform("texts", _tokenise), _bigrams).alias("templates")
    )


def _with_similarity(paragraphs: DataFrame) -> DataFrame:
    """Add ``similarity``: the highest fraction of any template's bigrams found in ``text`` outside negated clauses."""
    # The explode keeps Spark from recomputing the paragraph's bigrams for every template.
    tokenised = paragraphs.withColumn(
        "own", _tokenise(regexp_replace("text", _NEGATED_CLAUSE_PATTERN, " "))
    )
    with_bigrams = tokenised.withColumn("own", explode(array(_bigrams(col("own")))))
    containment_scores = transform(
        "templates",
        lambda bigrams: try_divide(
            size(array_intersect("own", bigrams)), size(bigrams)
        ),
    )
    return with_bigrams.withColumn(
        "similarity", coalesce(array_max(containment_scores), lit(0.0))
    )


def _with_ngrams(rows: DataFrame, words: Column) -> DataFrame:
    tokenised = rows.withColumn("grams", words)
    return tokenised.withColumn(
        "grams", concat(array_distinct("grams"), _bigrams(col("grams")))
    )


def _split_paragraphs(text: str) -> Column:
    return split(text, _PARAGRAPH_BREAK)


def _tokenise(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license"."""
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]++"), 0)


def _bigrams(words: Column) -> Column:
    count = greatest(size(words) - 1, lit(0))
    pairs = zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: concat(left, lit(" "), right),
    )
    return array_distinct(pairs)


def _literal_table(
    spark: SparkSession, rows: Sequence[Sequence], **columns: str
) -> DataFrame:
    """Build a small DataFrame by parsing JSON in the JVM, since ``createDataFrame`` would start Python workers."""
    schema = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )
