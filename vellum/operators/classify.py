"""Review classification on Spark: splits, sampling, cleaning, training, scoring, metrics.

Training is MLlib (feature hashing and multinomial logistic regression with
an L1 penalty, optionally IDF weighting), so the corpus never leaves the
executors; only model coefficients and metrics reach the driver.  The L1
penalty matters: reviews mix a few sentiment words with many rare words, and
a sparse model ignores the rare ones instead of fitting noise to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.config import checkpointed, for_fitting
from vellum.functions.columns import seeded_digest
from vellum.functions.text import indexed
from vellum.operators import text, wordforms
from vellum.operators.enrich import fits_in_rows

LABEL_NAMES = ("negative", "positive")


# ---- splits and sampling -----------------------------------------------------


def labelled_splits(reviews: DataFrame, seed: int = 42, validation_digits: str = "def") -> DataFrame:
    """Labelled reviews with a validation split carved out of train.

    ``unsup`` and unlabelled rows are left out; a train row becomes
    ``validation`` when the md5 of ``"<seed>:<review_id>"`` starts with one of
    ``validation_digits``.  Test rows stay test, used only for the final report.
    """
    labelled = reviews.where(F.col("label").isNotNull() & (F.col("split") != "unsup"))
    first = F.substring(seeded_digest("review_id", seed), 1, 1)
    split = F.when((F.col("split") == "train") & first.isin(*validation_digits), F.lit("validation")).otherwise(F.col("split"))
    return labelled.select("review_id", "text", "label", split.alias("split"))


def seeded_sample(df: DataFrame, sizes: dict[str, int] | None = None, seed: int = 42) -> DataFrame:
    """A repeatable fixed-size sample per split: the smallest seeded md5 digests.

    Each split is an ordered limit (a take-ordered plan: every task keeps its
    own best ``n`` rows and only those meet), so a split holding most of the
    rows never lands in one task; ties on the digest go by review id.
    """
    sizes = sizes or {"train": 2000, "test": 500}
    digest = seeded_digest("review_id", seed)
    parts = [
        df.where(F.col("split") == F.lit(split)).orderBy(digest, F.col("review_id")).limit(n).select("review_id", "split", "label")
        for split, n in sizes.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- cleaning ------------------------------------------------------------------


def _changed_and_joined(words: DataFrame, changes: dict[str, str | None], out: str) -> DataFrame:
    """Join each array ``_words`` by spaces after ``changes``; a word changed to None is dropped."""
    shared = words.sparkSession.sparkContext.broadcast(changes)

    @F.arrow_udf("string")
    def joined(arrays: pa.Array) -> pa.Array:
        coded = arrays.flatten().dictionary_encode()  # each different word is looked up once
        changed = pa.array([shared.value.get(w, w) for w in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
        kept = changed.is_valid()
        sizes = np.bincount(pc.list_parent_indices(arrays).filter(kept).to_numpy(), minlength=len(arrays))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), changed.filter(kept))
        return pc.if_else(arrays.is_valid(), pc.binary_join(lists, " "), pa.scalar(None, pa.string()))

    return words.withColumn(out, joined("_words"))


def with_clean_text(
    docs: DataFrame,
    abbreviations,
    stop_words: DataFrame,
    lexicon: DataFrame,
    exceptions: DataFrame,
    id_col: str = "review_id",
    text_col: str = "text",
    lang: str = "en",
    pos: str = "n",
    broadcast_rows: int = 5_000_000,
) -> DataFrame:
    """Add ``clean_text``: letters-only lower-cased tokens, stop words dropped,
    lemmatised for ``pos``, joined by single spaces.

    Null text gives null; text with no token left gives ``''``.  The stop words and
    the lemma lookup are resource-sized: after a size check every executor gets them
    as one table of words to change, and a document stays one row throughout.
    Beyond ``broadcast_rows`` they are joined to the tokens, which are regrouped by
    ``id_col``; nothing is shuffled for the grouping if ``docs`` is partitioned by it.
    """
    stops = stop_words.where(F.col("lang") == lang).select(F.col("word").alias("form")).distinct()
    lemmas = wordforms.lemma_lookup(lexicon, exceptions, pos).select("form", "lemma")
    changes = lemmas.join(stops, "form", "left_anti").unionByName(stops.withColumn("lemma", F.lit(None).cast("string")))
    words = text.with_alpha_tokens(docs, abbreviations, text_col, "_words")
    if fits_in_rows(changes, broadcast_rows):
        return _changed_and_joined(words, dict(changes.toLocalIterator()), "clean_text").drop("_words")
    tokens = words.select(id_col, indexed(F.col("_words"), "tok_idx", "form")).join(changes.withColumn("_listed", F.lit(True)), "form", "left")
    kept = tokens.where("_listed is null or lemma is not null").select(id_col, F.struct("tok_idx", F.coalesce("lemma", "form").alias("word")).alias("_t"))
    gathered = kept.groupBy(id_col).agg(F.array_join(F.array_sort(F.collect_list("_t"))["word"], " ").alias("_joined"))
    cleaned = F.when(F.col(text_col).isNotNull(), F.coalesce("_joined", F.lit("")))
    return docs.join(gathered, id_col, "left").withColumn("clean_text", cleaned).drop("_joined")


def clean_text(docs: DataFrame, abbreviations, stop_words: DataFrame, lexicon: DataFrame, exceptions: DataFrame, id_col: str = "review_id", **options) -> DataFrame:
    """``(id, clean_text)`` of :func:`with_clean_text`, which has the same ``options``."""
    return with_clean_text(docs, abbreviations, stop_words, lexicon, exceptions, id_col, **options).select(id_col, "clean_text")


# ---- training ------------------------------------------------------------------


@dataclass(frozen=True)
class Settings:
    """One candidate configuration of the text classifier."""

    name: str = "l1_0.02"
    num_features: int = 1 << 16
    reg_param: float = 0.02
    elastic_net: float = 1.0
    max_iter: int = 60
    use_idf: bool = False
    min_doc_freq: int = 1


DEFAULT_CANDIDATES = (
    Settings("l1_0.01", reg_param=0.01),
    Settings("l1_0.02", reg_param=0.02),
    Settings("l1_0.05", reg_param=0.05),
)


def classifier_pipeline(settings: Settings, text_col: str = "clean_text", label_col: str = "label") -> Pipeline:
    tok = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern="\\s+", gaps=True, toLowercase=False)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=settings.num_features)
    weighting = [IDF(inputCol="_tf", outputCol="_features", minDocFreq=settings.min_doc_freq)] if settings.use_idf else []
    features = "_features" if settings.use_idf else "_tf"
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label_col,
        family="multinomial",
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        rawPredictionCol="_raw",
        probabilityCol="_prob",
        predictionCol="_pred",
    )
    return Pipeline(stages=[tok, tf, *weighting, lr])


def _training_frame(train: DataFrame) -> DataFrame:
    return train.select(F.coalesce("clean_text", F.lit("")).alias("clean_text"), F.col("label").cast("double").alias("label"))


def fit_classifier(train: DataFrame, settings: Settings = Settings()) -> PipelineModel:
    """Fit on rows with ``clean_text`` (null treated as empty) and ``label``."""
    return classifier_pipeline(settings).fit(for_fitting(_training_frame(train)))


def fit_candidates(train: DataFrame, candidates: Sequence[Settings]) -> list[PipelineModel]:
    """Fit several settings; candidates sharing a featurisation share its vectors.

    Tokenising, hashing and IDF run once per distinct featurisation and the
    vectors are checkpointed; only the logistic regression is refit per
    candidate.  Each result is a complete pipeline model.
    """
    rows = _training_frame(train)
    groups: dict[tuple, list[int]] = {}
    for i, c in enumerate(candidates):
        groups.setdefault((c.num_features, c.use_idf, c.min_doc_freq), []).append(i)
    models: list[PipelineModel | None] = [None] * len(candidates)
    for members in groups.values():
        first = candidates[members[0]]
        stages = classifier_pipeline(first).getStages()
        featurizer = Pipeline(stages=stages[:-1]).fit(rows)
        vectors = for_fitting(checkpointed(featurizer.transform(rows).select(stages[-1].getFeaturesCol(), "label")))
        for i in members:
            lr = classifier_pipeline(candidates[i]).getStages()[-1]
            models[i] = PipelineModel(stages=[*featurizer.stages, lr.fit(vectors)])
    return models


def loss_history(model: PipelineModel) -> list[float]:
    """Training objective (mean log loss plus regularisation) per iteration."""
    return list(model.stages[-1].summary.objectiveHistory)


def score(model: PipelineModel, docs: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``(id, logits)``: the two class scores, negative first; null text gives null."""
    prepared = docs.withColumn("_null", F.col("clean_text").isNull()).withColumn(
        "clean_text", F.coalesce("clean_text", F.lit(""))
    )
    out = model.transform(prepared)
    logits = F.when(~F.col("_null"), vector_to_array("_raw"))
    keep = [c for c in docs.columns if c != "clean_text"]
    return out.select(*keep, logits.alias("logits"))


def decode(scores: DataFrame) -> DataFrame:
    """Softmax probabilities, predicted class (ties to 0) and its name.

    The maximum logit is subtracted before ``exp``, so large scores stay exact.
    """
    top = F.array_max("logits")
    exps = F.transform("logits", lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform(exps, lambda x: x / total)
    staged = scores.withColumn("probabilities", F.when(F.col("logits").isNotNull(), probs))
    p = F.col("probabilities")
    predicted = F.when(p.isNotNull(), F.when(p[1] > p[0], F.lit(1)).otherwise(F.lit(0)))
    name = F.when(predicted == 1, F.lit(LABEL_NAMES[1])).when(predicted == 0, F.lit(LABEL_NAMES[0]))
    return staged.withColumn("predicted", predicted.cast("int")).withColumn("label_name", name)


def mean_log_loss(decoded: DataFrame, eps: float = 1e-15) -> DataFrame:
    """One row ``val_log_loss``: mean of ``-log p(label)``, clipped at ``eps``."""
    p = F.when(F.col("label") == 1, F.col("probabilities")[1]).otherwise(F.col("probabilities")[0])
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return decoded.agg(F.avg(-F.log(clipped)).alias("val_log_loss"))


# ---- metrics ---------------------------------------------------------------------


def _class_counts(pred: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("label")).alias("correct")]
    for c in (0, 1):
        aggs += [
            F.count_if((F.col("label") == c) & (F.col("predicted") == c)).alias(f"tp{c}"),
            F.count_if(F.col("predicted") == c).alias(f"pp{c}"),
            F.count_if(F.col("label") == c).alias(f"sup{c}"),
        ]
    return pred.agg(*aggs)


def _ratio(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _per_class(c: int):
    precision = _ratio(F.col(f"tp{c}").cast("double"), F.col(f"pp{c}"))
    recall = _ratio(F.col(f"tp{c}").cast("double"), F.col(f"sup{c}"))
    f1 = _ratio(2 * precision * recall, precision + recall)
    return precision, recall, f1


def classification_metrics(pred: DataFrame) -> DataFrame:
    """One row: ``rows``, ``accuracy`` and support-weighted ``f1``; null predictions are wrong."""
    counts = _class_counts(pred)
    _, _, f0 = _per_class(0)
    _, _, f1 = _per_class(1)
    total = F.col("sup0") + F.col("sup1")
    weighted = _ratio(F.col("sup0") * f0 + F.col("sup1") * f1, total)
    return counts.select(
        F.col("n").alias("rows"),
        _ratio(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        weighted.alias("f1"),
    )


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    counts = _class_counts(pred)
    p0, r0, f0 = _per_class(0)
    p1, r1, f1 = _per_class(1)
    s0, s1 = F.col("sup0"), F.col("sup1")
    total = s0 + s1
    acc = _ratio(F.col("correct").cast("double"), F.col("n"))

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    def wavg(a, b):
        return _ratio(s0 * a + s1 * b, total)

    rows = F.array(
        row(LABEL_NAMES[0], p0, r0, f0, s0),
        row(LABEL_NAMES[1], p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, F.col("n")),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total),
    )
    return counts.select(F.inline(rows))


def select_best(losses: Sequence[tuple[str, float]]) -> int:
    """Index of the lowest loss, ties to the earlier candidate."""
    best = 0
    for i, (_, loss) in enumerate(losses):
        if loss < losses[best][1]:
            best = i
    return best
