"""Language, toxicity and quality of documents by compression with class dictionaries.

All three learn from a bounded sample of labelled texts and then score every whole text.
A null text counts as empty. Only the text is an input of a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.compression import (
    BinaryModel, Compressors, Segments, bounded_sample, dictionaries, fold, train_binary)
from threadline.llm.kept import release

#: Most labelled documents a model is fitted on.
TRAINING_ROWS = 8000
#: Most characters taken from one training document, so that a few long ones don't fill the driver. Longer
#: texts give so many stretches, evenly spread from their start to their end.
TRAINING_CHARS = 20_000
_STRETCHES = 10

UNDETERMINED = "und"

TOXIC_SEGMENTS = Segments(shortest=8, longest=10, at_word_start=True, count=5000, ratio=12, evidence=1.5, gap=2)
QUALITY_SEGMENTS = Segments(shortest=5, longest=5, count=1000, ratio=4)
LANGUAGE_SEGMENTS = Segments(shortest=5, longest=5, count=2000, ratio=2)


def _spread(text: Column) -> Column:
    """``text``, or stretches of a long one that together have ``TRAINING_CHARS`` characters."""
    size = TRAINING_CHARS // _STRETCHES
    gap = (F.length(text) - size) / (_STRETCHES - 1)
    stretches = [F.substr(text, F.floor(gap * i).cast("int") + 1, F.lit(size)) for i in range(_STRETCHES)]
    return F.when(F.length(text) <= TRAINING_CHARS, text).otherwise(F.concat(*stretches))


def _training(labelled: DataFrame, id_col: str, text: str, label: str, bound: int) -> pd.DataFrame:
    narrow = (labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
              .select(F.col(id_col).alias("id"), _spread(F.col(text)).alias("text"),
                      F.col(label).alias("label")))
    return bounded_sample(narrow, "id", bound)


def fit_binary(labelled: DataFrame, label: str, how: Segments, match: int, window: int,
               id_col: str = "doc_id", text: str = "text", bound: int = TRAINING_ROWS) -> BinaryModel:
    """A model of a 0/1 label; rows with a null text or label teach nothing."""
    rows = _training(labelled, id_col, text, label, bound)
    return train_binary(rows["text"].tolist(), rows["label"].astype(int).tolist(), how, match, window)


def fit_toxicity(labelled: DataFrame, label: str = "toxic", **columns: object) -> BinaryModel:
    """Abuse shows in single words, so segments are short words and beginnings of longer ones, and windows are short."""
    return fit_binary(labelled, label, TOXIC_SEGMENTS, match=7, window=200, **columns)


def fit_quality(labelled: DataFrame, label: str = "quality", **columns: object) -> BinaryModel:
    """Quality shows in the texture of a whole text, so any frequent character segment counts."""
    return fit_binary(labelled, label, QUALITY_SEGMENTS, match=5, window=512, **columns)


def score_column(model: BinaryModel, text: Column) -> Column:
    """The score of a text column as a column; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series(model.score(texts.tolist()))

    return score(F.coalesce(text, F.lit("")))


def score_texts(docs: DataFrame, model: BinaryModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for every row.

    Repeated rows are scored each; null and empty texts get the score of an empty text.
    """
    narrow = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = narrow.drop("_text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            score = model.score(batch["_text"].tolist())
            yield batch.drop(columns="_text").assign(score=score, predicted=(score >= .5).astype(np.int32))

    return narrow.mapInPandas(scored, schema)


class LanguageModel:
    """Class dictionaries per language; chooses the language with the smallest output.

    Of equal outputs the language that comes first wins; dictionaries are given most common language first.
    """

    def __init__(self, coder: Compressors | None, margin: float) -> None:
        self.coder, self.margin = coder, margin
        self.names = list(coder.contents) if coder else []

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin to the runner-up is wide enough to rely on."""
        if not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        sizes = self.coder.sizes(text).sum(0)
        order = np.argsort(sizes, kind="stable")
        best = int(order[0])
        if len(order) == 1:
            return self.names[best], 1.0, True
        margin = float(sizes[order[1]] - sizes[best]) / (len(text.encode()) + 1)
        return self.names[best], 1 - .5 * float(np.exp(-margin / self.margin)), margin >= self.margin


def fit_languages(labelled: DataFrame, lang: str = "lang", id_col: str = "doc_id", text: str = "text",
                  margin: float = 0.01, bound: int = TRAINING_ROWS) -> LanguageModel:
    """Learns one dictionary per language; ``margin`` is in saved bytes per byte of text."""
    rows = _training(labelled, id_col, text, lang, bound)
    if rows.empty:
        return LanguageModel(None, margin)
    contents = dictionaries(rows["text"].tolist(), rows["label"].tolist(), LANGUAGE_SEGMENTS)
    common_first = {name: contents[name] for name in rows["label"].value_counts().index}
    return LanguageModel(Compressors(common_first, match=5, window=1024), margin)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``lang_pred``, ``score`` and ``reliable``.

    Texts without a letter (null and empty ones too) are ``und``. With a narrow margin the
    closest language is still named, but ``reliable`` is false.
    """
    narrow = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = narrow.drop("_text").withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "reliable": F.lit(True)}).schema

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.predict(text) for text in batch["_text"]],
                                 columns=["lang_pred", "score", "reliable"], index=batch.index)
            yield pd.concat([batch.drop(columns="_text"), found], axis=1)

    return narrow.mapInPandas(predicted, schema)


def _labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the documents that name theirs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 3) != 1))
    return identify_languages(docs.withColumn("held_out", fold("doc_id", 3) == 1), model, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(_labelled(spark, folder, "toxic").where(fold("doc_id", 5) != 0))
    return score_texts(docs.withColumn("held_out", fold("doc_id", 5) == 0), model, ["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two of three folds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(_labelled(spark, folder, "quality").where(fold("doc_id", 3) != 1))
    return score_texts(docs.withColumn("held_out", fold("doc_id", 3) == 1), model, ["doc_id", "held_out"])
