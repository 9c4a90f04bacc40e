"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled rows. Inference runs in the tasks that read the documents: every
byte is classified, and a document's probabilities are the mean over its bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.llm import byte_gru
from closecast.llm.arrays import build_struct_array
from closecast.llm.corpus import pack_row_struct, document_join_key, text_or_empty
from closecast.llm.tokens import Texts, map_texts

UNDETERMINED = "und"
MIN_SCORE = 0.5


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling and training hyperparameters.

    The sample has at most ``max_rows`` rows, split equally across languages where enough rows exist. Training reads
    every byte of the sampled texts, so ``steps`` and ``batch_size`` are lower bounds. Increase ``units`` and ``steps``
    for more than a handful of languages.
    """

    max_rows: int = 1000
    units: int = 8
    steps: int = 200
    batch_size: int = 96
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and their class labels. Both are unset if there was no labelled text."""

    languages: tuple[str, ...] = ()
    weights: byte_gru.Weights | None = None


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_data(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    text = text_or_empty()
    labelled = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter(text)
    )
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(config.max_rows)
        .toArrow()
    )
    rows_per_language = config.max_rows / max(language_counts.num_rows, 1)
    sampling_hash = F.xxhash64(document_join_key(), F.lit(config.seed))
    sampled = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .withColumn(
            "draw", F.pmod(sampling_hash, F.lit(2**52)) / 2**52 * F.col("count")
        )
        .filter(F.col("draw") < rows_per_language)
        .select("draw", "lang", text.alias("text"))
    )
    return sampled.orderBy(sampled.columns).limit(config.max_rows).toArrow()


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with no label or no letters. Row order does not matter."""
    sample = _sample_training_data(docs, config)
    if not sample.num_rows:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = Texts.of(sample["text"].combine_chunks())
    weights = byte_gru.fit(
        texts,
        labels,
        config.units,
        config.steps,
        config.batch_size,
        config.learning_rate,
        config.seed,
    )
    return LanguageModel(tuple(languages), weights)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and its probability, ``score``. The prediction depends only on the text."""

    def predict(texts: Texts) -> pa.Array:
        probabilities = np.zeros((texts.n_texts, 1))
        if model.languages:
            probabilities = np.hstack(
                [
                    probabilities,
                    byte_gru.predict_text_probabilities(model.weights, texts),
                ]
            )
        labels = pa.array([UNDETERMINED, *model.languages])
        return build_struct_array(
            lang_pred=labels.take(probabilities.argmax(axis=1)),
            score=probabilities.max(axis=1).round(5),
        )

    return map_texts(
        predict,
        "struct<lang_pred: string, score: double>",
        F.when(_has_letter(text), text),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row.

    Rows are classified independently, and ties are broken by language name. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if the model has no languages.
    """
    return docs.select(
        "doc_id", predict_language(text_or_empty(), model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (by default, any in the model) with at least ``min_score``.

    Rows are classified independently and keep all their columns. Texts that are null, empty or have no letters are
    always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_or_empty()))
    predictions = pack_row_struct(docs).withColumn(
        "guess", predict_language(text_or_empty("row.text"), model)
    )
    is_target_language = F.col("guess.lang_pred").isin(
        list(languages or model.languages)
    )
    return predictions.filter(
        is_target_language & (F.col("guess.score") >= min_score)
    ).select("row.*")
