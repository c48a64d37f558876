"""A quality classifier co-trained on the text content and the page metadata of documents.

Each view has its own classifier. In every co-training round, both score the whole corpus and each
passes its most confident predictions to the other as pseudo-labels. The final score combines the
two calibrated views. Calibration uses only ground-truth labels, with out-of-fold predictions.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.documents import text_key
from salesloom.llm.labels import deduplicate_labels
from salesloom.llm.linear import LinearModel, fit_logistic, sigmoid
from salesloom.llm.quality_views import extract_view_features, view_input_columns
from salesloom.llm.workers import (
    Batches,
    to_byte_strings,
    map_batches,
    ship_library,
    iter_text_chunks,
)
from salesloom.operators.sets import union_all
from salesloom.scratch import ScratchWorkspace

log = logging.getLogger(__name__)

VIEWS = ("content", "page")
MIN_SCORE = 0.5

_NUM_FOLDS = 3
_CALIBRATION_PENALTY = 0.1
_FEATURE_SCHEMA = "doc_id long, text_key long, content binary, page binary"
_CANDIDATE_SCHEMA = f"{_FEATURE_SCHEMA}, pupil string, label int, certainty double"
_EXAMPLE_COLUMNS = ("text_key", *VIEWS, "label")


@dataclass(frozen=True)
class CoTrainingSettings:
    """Limits on the labelled rows fitted in memory and on pseudo-labelling.

    In each of the `exchanges` rounds, a view pseudo-labels up to `max_pseudo_labels` documents,
    capped at the number of ground-truth labels and in the same class proportions. Each pseudo-label
    needs a confidence of at least `min_confidence`.
    """

    max_labelled: int = 8_000
    exchanges: int = 3
    max_pseudo_labels: int = 400
    min_confidence: float = 0.9
    penalty: float = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their combination, and each view's pseudo-label count."""

    views: Mapping[str, LinearModel]
    combination: LinearModel
    received: Mapping[str, int]

    def scores(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return the probability of good quality from the combined model and from each view."""
        margins = {
            name: (
                self.views[name].margins(features)
                if self.views
                else np.zeros(len(batch))
            )
            for name, features in extract_view_features(batch).items()
        }
        combined = self.combination.margins(
            np.column_stack([margins[name] for name in VIEWS])
        )
        view_scores = {f"{name}_score": sigmoid(margins[name]) for name in VIEWS}
        return {"score": sigmoid(combined), **view_scores}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings | None = None
) -> QualityModel:
    """Co-train on all of `docs`, starting from `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    Null labels and null ids are ignored, and identical texts are deduplicated. If either class has
    no examples, a warning is logged and every score is 0.5, so that no document is rejected.
    """
    settings = settings or CoTrainingSettings()
    inputs = docs.select(
        F.col("doc_id").cast("long"), text_key(), *view_input_columns(docs)
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        features = workspace.store(
            map_batches(inputs, _extract_features, _FEATURE_SCHEMA)
        )
        labelled = _sample_labelled_docs(features, labels, settings.max_labelled)
        true_labels = labelled["label"].to_numpy()
        if len(set(true_labels)) < 2:
            log.warning(
                "The %d labelled documents are not of both qualities.", len(true_labels)
            )
            return QualityModel({}, LinearModel(np.zeros(len(VIEWS)), 0.0), {})

        max_per_round = min(settings.max_pseudo_labels, len(true_labels))
        quotas = [
            math.ceil(max_per_round * np.mean(true_labels == label)) for label in (0, 1)
        ]
        examples = dict.fromkeys(VIEWS, labelled)
        model = _fit_views(examples, len(labelled), settings.penalty)
        for _ in range(settings.exchanges):
            known_keys = {
                view: table["text_key"].to_numpy() for view, table in examples.items()
            }
            find_candidates = partial(
                _offer, model, known_keys, quotas, settings.min_confidence
            )
            selected = _select_most_confident(
                map_batches(features, find_candidates, _CANDIDATE_SCHEMA),
                quotas,
                workspace,
            )
            if not len(selected):
                break
            for view in VIEWS:
                new_examples = selected.filter(pc.field("pupil") == view).select(
                    _EXAMPLE_COLUMNS
                )
                examples[view] = pa.concat_tables(
                    [examples[view], new_examples.cast(labelled.schema)]
                )
            model = _fit_views(examples, len(labelled), settings.penalty)
        return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score`, `content_score` and `page_score` for every row; 1 is best.

    Texts are not truncated. A null text is treated as empty, and null or missing `source`, `lang`
    and `n_chars` are treated as values of their own. Duplicate rows and rows with a null id are
    scored like any other.
    """
    return docs.select("doc_id", _scores(docs, model).alias("scores")).select(
        "doc_id", "scores.*"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows scoring at least `min_score`, with all columns unchanged. Does not shuffle."""
    return docs.filter(_scores(docs, model)["score"] >= min_score)


def _scores(docs: DataFrame, model: QualityModel) -> Column:
    def score_rows(rows: pa.Array) -> pa.Array:
        chunk_scores = map(
            model.scores, iter_text_chunks([pa.RecordBatch.from_struct_array(rows)])
        )
        return pa.concat_arrays(
            [pa.record_batch(scores).to_struct_array() for scores in chunk_scores]
        )

    ship_library(docs.sparkSession)
    schema = "score double, content_score double, page_score double"
    return F.arrow_udf(score_rows, schema)(F.struct(*view_input_columns(docs)))


def _extract_features(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        views = {
            name: [row.tobytes() for row in matrix]
            for name, matrix in extract_view_features(chunk).items()
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text_key": chunk["text_key"], **views}
        )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    packed = b"".join(to_byte_strings(rows[view]))
    return np.frombuffer(packed, np.float16).reshape(len(rows), -1).astype(float)


def _sample_labelled_docs(
    features: DataFrame, labels: DataFrame, sample_size: int
) -> pa.Table:
    """Deterministically sample labelled documents by taking the smallest distinct text hashes."""
    example = F.min(F.struct("doc_id", *VIEWS, "label")).alias("example")
    return (
        features.join(deduplicate_labels(labels, "quality"), "doc_id")
        .groupBy("text_key")
        .agg(example)
        .select("text_key", "example.*")
        .select(*_EXAMPLE_COLUMNS)
        .orderBy("text_key")
        .limit(sample_size)
        .toArrow()
    )


def _fit_views(
    examples: Mapping[str, pa.Table], num_labelled: int, penalty: float
) -> QualityModel:
    """Fit and calibrate both views. The first `num_labelled` examples of each are ground truth."""
    views, out_of_fold_margins = {}, []
    for view in VIEWS:
        features = _to_feature_matrix(examples[view], view)
        labels = examples[view]["label"].to_numpy()
        folds = np.full(len(labels), -1)
        folds[np.argsort(labels[:num_labelled], kind="stable")] = (
            np.arange(num_labelled) % _NUM_FOLDS
        )
        margins = np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            held_out = folds == fold
            fold_model = fit_logistic(features[~held_out], labels[~held_out], penalty)
            margins[held_out] = fold_model.margins(features[held_out])

        platt = fit_logistic(
            margins[:num_labelled, None], labels[:num_labelled], _CALIBRATION_PENALTY
        )
        full_model, [slope] = fit_logistic(features, labels, penalty), platt.weights
        views[view] = LinearModel(
            slope * full_model.weights, slope * full_model.bias + platt.bias
        )
        out_of_fold_margins.append(platt.margins(margins[:num_labelled, None]))

    combined = fit_logistic(
        np.column_stack(out_of_fold_margins),
        labels[:num_labelled],
        _CALIBRATION_PENALTY,
    )
    return QualityModel(
        views, combined, {view: len(examples[view]) - num_labelled for view in VIEWS}
    )


def _select_most_confident(
    candidates: DataFrame, quotas: list[int], workspace: ScratchWorkspace
) -> pa.Table:
    """Select the most confident distinct candidates for each student view (`pupil`) and label."""
    best_duplicate = F.max(F.struct("certainty", *VIEWS)).alias("copy")
    deduplicated = workspace.store(
        candidates.groupBy("pupil", "label", "text_key").agg(best_duplicate)
    )
    top_candidates = union_all(
        deduplicated.filter((F.col("pupil") == student) & (F.col("label") == label))
        .orderBy(F.desc("copy.certainty"), "text_key")
        .limit(quota)
        for student in VIEWS
        for label, quota in enumerate(quotas)
    )
    return (
        top_candidates.select("pupil", "label", "text_key", "copy.*")
        .toArrow()
        .sort_by("text_key")
    )


def _offer(
    model: QualityModel,
    known: Mapping[str, np.ndarray],
    quotas: list[int],
    min_confidence: float,
    batches: Batches,
) -> Batches:
    """Yield each view's most confident pseudo-label candidates per batch.

    Documents whose text key is in `known`, the other view's training set, are skipped.
    """
    for batch in filter(len, batches):
        keys = batch["text_key"].to_numpy()
        for teacher, student in (VIEWS, VIEWS[::-1]):
            margins = model.views[teacher].margins(_to_feature_matrix(batch, teacher))
            is_new = ~np.isin(keys, known[student])
            for label, logits in enumerate((-margins, margins)):
                confident = np.flatnonzero(is_new & (sigmoid(logits) >= min_confidence))
                confident = confident[np.lexsort((keys[confident], -logits[confident]))]
                top_indices = confident[
                    np.sort(np.unique(keys[confident], return_index=True)[1])
                ][: quotas[label]]
                yield (
                    batch.take(top_indices)
                    .append_column(
                        "pupil", pa.array([student] * len(top_indices), pa.string())
                    )
                    .append_column(
                        "label", pa.array([label] * len(top_indices), pa.int32())
                    )
                    .append_column("certainty", pa.array(logits[top_indices]))
                )
