"""A document quality classifier co-trained on text and metadata.

Each view has its own classifiers. Every round scores all documents, and one view's confident predictions on
unlabelled documents become pseudo-labels for the other (Blum and Mitchell, "Combining Labeled and Unlabeled Data
with Co-Training", 1998). Both views are calibrated on held-out labels, so an uninformative view produces no
pseudo-labels and does not affect the final score. The corpus text is never shuffled: only scores are joined with
the labels, and models are fitted on bounded samples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    tanh,
    when,
)

from tollbook.llm.arrays import nest, slice_batches_by_bytes, unnest
from tollbook.llm.logistic import LogisticModel, base_log_odds
from tollbook.llm.quality_views import content_view, metadata_view
from tollbook.llm.tables import (
    bounded_sample,
    deterministic_uniform,
    read_corpus,
    store,
)

VIEWS = ("content", "metadata")
ASPECTS = ("quality", "toxic")
METADATA_COLUMNS = ("lang", "source", "n_chars")

# Hold out every Nth label for calibration.
_CALIBRATION_FOLD = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and sample size limits.

    Attributes:
        rounds: number of rounds in which the views exchange pseudo-labels.
        confidence: minimum calibrated probability for a prediction to become a pseudo-label.
        max_labelled: maximum number of labelled documents used for training.
        max_exchanged: maximum pseudo-labels per round, split evenly across views, aspects and classes.
        max_sample_bytes: maximum text size of a labelled or pseudo-labelled sample; larger samples are truncated.
        pseudo_weight: sample weight of a pseudo-label relative to a true label.
    """

    rounds: int = 2
    confidence: float = 0.97
    max_labelled: int = 16_000
    max_exchanged: int = 4_000
    max_sample_bytes: int = 96 * 2**20
    pseudo_weight: float = 0.25


@dataclass(frozen=True)
class QualityClassifier:
    """Calibrated models by view and aspect, with prior log-odds per aspect and pseudo-label counts per round."""

    models: dict[tuple[str, str], LogisticModel]
    base: dict[str, float]
    metadata: Sequence[str]
    exchanged: tuple[int, ...] = ()

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, quality_score, toxic_score, content_score, metadata_score, keep)`` for each row.

        The first two scores are probabilities combining both views, assumed conditionally independent given the
        class. The next two are the per-view probabilities of good quality. ``keep`` is true unless a document is
        likely low quality, is likely toxic, or has null or blank text. Null metadata is treated as a regular
        value, and each row is scored independently, even if its ``doc_id`` is duplicated or null.
        """

        def combine_views(aspect: str) -> Column:
            return _sigmoid_column(
                sum(col(f"{view}_{aspect}") for view in VIEWS) - self.base[aspect]
            )

        return self.view_log_odds(documents).select(
            "doc_id",
            *(combine_views(aspect).alias(f"{aspect}_score") for aspect in ASPECTS),
            *(
                _sigmoid_column(col(f"{view}_quality")).alias(f"{view}_score")
                for view in VIEWS
            ),
            (
                col("has_text")
                & (combine_views("quality") >= 0.5)
                & (combine_views("toxic") <= 0.5)
            ).alias("keep"),
        )

    def view_log_odds(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_bytes, has_text)`` and the ``<view>_<aspect>`` log-odds for each row."""
        models = self.models

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_bytes(batches):
                features = {
                    "content": content_view(batch["text"]),
                    "metadata": unnest(batch["metadata"]),
                }
                scores = {
                    f"{view}_{aspect}": model.log_odds(*features[view])
                    for (view, aspect), model in models.items()
                }
                yield pa.record_batch(
                    {name: batch[name] for name in ("doc_id", "n_bytes", "has_text")}
                    | scores
                )

        score_fields = ", ".join(f"{view}_{aspect} double" for view, aspect in models)
        schema = f"doc_id bigint, n_bytes int, has_text boolean, {score_fields}"
        return _prepare_inputs(documents, self.metadata).mapInArrow(
            score_batches, schema
        )


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    plan: CoTrainingConfig = CoTrainingConfig(),
) -> QualityClassifier:
    """Train a classifier from ``labels``, which has 0/1 ``quality`` and ``toxic`` values for some ``doc_id`` keys.

    Null labels are treated as unknown, multiple labels for a document are averaged, and labels with no matching
    document are ignored. An aspect with no labels gets probability 0.5, which filters out nothing.

    Args:
        metadata_cols: columns of ``documents`` that form the metadata view.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        *(avg(col(aspect).cast("double")).alias(aspect) for aspect in ASPECTS)
    )
    labelled = store(
        _prepare_inputs(documents, metadata_cols)
        .select("doc_id", "n_bytes")
        .join(doc_labels, "doc_id")
    )
    sample = _limit_sample_bytes(
        bounded_sample(labelled, plan.max_labelled, "doc_id"), plan
    ).drop_duplicates("doc_id")
    examples = _labelled_examples(sample)
    features = _fetch_features(documents, metadata_cols, sample["doc_id"])
    classifier = _fit_classifier(examples, features, metadata_cols, exchanged=())
    for round_idx in range(plan.rounds):
        pseudo_labels = _pseudo_labels(
            classifier.view_log_odds(documents).join(doc_labels, "doc_id", "left"),
            plan,
            round_idx,
        )
        features |= _fetch_features(documents, metadata_cols, pseudo_labels["doc_id"])
        examples = pd.concat([examples, pseudo_labels]).drop_duplicates(
            ["doc_id", "view", "aspect"], keep="last"
        )
        classifier = _fit_classifier(
            examples,
            features,
            metadata_cols,
            (*classifier.exchanged, len(pseudo_labels)),
        )
    return classifier


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    documents = read_corpus(spark, data_dir, "documents")
    return co_train(documents, read_corpus(spark, data_dir, "labels")).score(documents)


def _prepare_inputs(documents: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    text = coalesce("text", lit(""))
    return documents.select(
        col("doc_id").cast("bigint"),
        text.alias("text"),
        octet_length(text).alias("n_bytes"),
        text.rlike(r"\S").alias("has_text"),
        metadata_view(documents, metadata_cols).alias("metadata"),
    )


def _sigmoid_column(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * log_odds)


def _limit_sample_bytes(sample: DataFrame, plan: CoTrainingConfig) -> pd.DataFrame:
    pdf = sample.toArrow().to_pandas()
    return pdf[pdf["n_bytes"].astype("int64").cumsum() <= plan.max_sample_bytes].drop(
        columns="n_bytes"
    )


def _labelled_examples(sample: pd.DataFrame) -> pd.DataFrame:
    """Return ``(doc_id, aspect, label, held_out, weight, view)`` examples with a holdout stratified by class."""
    labels = sample.melt("doc_id", list(ASPECTS), "aspect", "label").dropna()
    held_out = labels.groupby(["aspect", "label"]).cumcount() % _CALIBRATION_FOLD == 1
    return pd.concat(
        [labels.assign(held_out=held_out, weight=1.0, view=view) for view in VIEWS]
    )


def _pseudo_labels(
    scored: DataFrame, plan: CoTrainingConfig, round_idx: int
) -> pd.DataFrame:
    """Sample pseudo-labels for each view from the other view's confident predictions on unlabelled documents.

    A prediction is skipped if the receiving view confidently predicts the opposite class.
    """
    cutoff = float(np.log(plan.confidence / (1 - plan.confidence)))

    def build_label_struct(view: str, teacher_view: str, aspect: str) -> Column:
        teacher = col(f"{teacher_view}_{aspect}")
        student = col(f"{view}_{aspect}")
        label = when((teacher >= cutoff) & (student > -cutoff), 1.0).when(
            (teacher <= -cutoff) & (student < cutoff), 0.0
        )
        fields = {
            "view": lit(view),
            "aspect": lit(aspect),
            "label": when(isnull(aspect), label),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    label_structs = [
        build_label_struct(*views, aspect)
        for views, aspect in product([VIEWS, VIEWS[::-1]], ASPECTS)
    ]
    candidates = store(
        scored.select("doc_id", "n_bytes", inline(array(*label_structs))).dropna()
    )
    strata_cols = ["view", "aspect", "label"]
    with_counts = candidates.join(
        broadcast(candidates.groupBy(strata_cols).count()), strata_cols
    )
    rand = deterministic_uniform(f"round {round_idx}", "doc_id", *strata_cols)
    sampled = with_counts.where(
        rand * col("count") < plan.max_exchanged / (2 * len(label_structs))
    ).drop("count")
    pseudo_labels = _limit_sample_bytes(
        sampled.orderBy(rand).limit(plan.max_exchanged), plan
    )
    return pseudo_labels.assign(held_out=False, weight=plan.pseudo_weight)


def _fetch_features(
    documents: DataFrame, metadata_cols: Sequence[str], doc_ids: pd.Series
) -> dict[tuple, np.ndarray]:
    """Collect the features of a bounded sample to the driver, keyed by ``(view, doc_id)``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            yield batch.select(["doc_id", "metadata"]).append_column(
                "content", nest(*content_view(batch["text"]))
            )

    if doc_ids.empty:
        return {}
    sample_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": doc_ids.unique()})
    )
    sample = _prepare_inputs(documents, metadata_cols).join(
        broadcast(sample_ids), "doc_id", "left_semi"
    )
    deduped = (
        sample.groupBy("doc_id")
        .agg(F.max(struct("text", "metadata")).alias("row"))
        .select("doc_id", "row.*")
    )
    table = deduped.mapInArrow(
        extract_features, "doc_id bigint, metadata array<int>, content array<int>"
    ).toArrow()
    return {
        (view, doc_id): row.values.to_numpy()
        for view in VIEWS
        for doc_id, row in zip(table["doc_id"].to_pylist(), table[view])
    }


def _fit_classifier(
    examples: pd.DataFrame,
    features: dict[tuple, np.ndarray],
    metadata_cols: Sequence[str],
    exchanged: tuple[int, ...],
) -> QualityClassifier:
    shuffled = examples.sample(frac=1, random_state=0)
    models, priors = {}, {}
    for view, aspect in product(VIEWS, ASPECTS):
        subset = shuffled[(shuffled["view"] == view) & (shuffled["aspect"] == aspect)]
        train, holdout = subset[~subset["held_out"]], subset[subset["held_out"]]
        x_train, x_holdout = (
            [features[view, doc_id] for doc_id in split["doc_id"]]
            for split in (train, holdout)
        )
        model = LogisticModel.fit(
            x_train, train["label"].to_numpy(), train["weight"].to_numpy()
        )
        models[view, aspect] = model.calibrated(x_holdout, holdout["label"].to_numpy())
        priors[aspect] = base_log_odds(holdout["label"].to_numpy())
    return QualityClassifier(models, priors, metadata_cols, exchanged)
