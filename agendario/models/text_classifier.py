"""Spark ML classifier for token arrays, with save and load support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, eval_once, or_empty
from agendario.functions.text import word_bigrams, words
from agendario.session import materialize
from agendario.sources.snapshots import SnapshotStore

NUM_HASH_FEATURES = 2**16
MAX_ITERATIONS = 20

# L2 penalty weight. Divided by the number of training examples to get regParam.
REGULARIZATION_STRENGTH = 1.0


def text_tokens(text: ColumnOrName) -> Column:
    """Tokenize text into distinct unigrams and bigrams, ignoring case and accents."""
    return eval_once(
        or_empty(words(text)),
        lambda tokens: F.array_union(tokens, word_bigrams(tokens)),
    )


@dataclass(frozen=True)
class TokenClassifier:
    """Multinomial logistic regression on hashed tokens. Model size is independent of data size."""

    regression: LogisticRegressionModel
    labels: Sequence[str]

    @classmethod
    def train(
        cls, examples: DataFrame, tokens: Column, label: Column, labels: Sequence[str]
    ) -> TokenClassifier:
        """Fit a classifier on the examples whose ``label`` is in ``labels``.

        Duplicate examples are aggregated into one weighted row. Each label also gets a placeholder
        example with no tokens, so training succeeds even if a label has no examples.
        """
        spark = examples.sparkSession
        label_index = F.array_position(F.lit(list(labels)), label) - 1
        labelled = examples.filter(label_index >= 0).select(
            tokens.alias("_tokens"), label_index.alias("label")
        )
        placeholders = spark.range(len(labels), numPartitions=1).select(F.array(), "id")
        weighted = materialize(
            labelled.union(placeholders).groupBy("_tokens", "label").count()
        )
        regression = LogisticRegression(
            featuresCol="_features",
            weightCol="count",
            family="multinomial",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARIZATION_STRENGTH / weighted.agg(F.sum("count")).first()[0],
            standardization=False,
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="",
        )
        return cls(
            regression.fit(_hash_tokens(weighted, NUM_HASH_FEATURES)), tuple(labels)
        )

    def predict(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add the most likely label as ``predicted`` and its probability as ``confidence``.

        Rows are scored in Arrow batches by looking up their token weights. The model's built-in
        ``transform`` would scan the full coefficient matrix for every row.
        """
        weights = self.regression.coefficientMatrix.toArray().T.copy()
        intercepts = self.regression.interceptVector.toArray()
        labels = self.labels

        @F.arrow_udf("predicted string, confidence double")
        def predict_batch(features: pa.Array) -> pa.Array:
            margins = np.tile(intercepts, (len(features), 1))
            row_indices = pc.list_parent_indices(features).to_numpy()
            np.add.at(margins, row_indices, weights[features.flatten().to_numpy()])
            scores = np.exp(margins - margins.max(axis=1, keepdims=True))
            arrays = [
                pa.array(labels).take(scores.argmax(axis=1)),
                (1 / scores.sum(axis=1)).round(6),
            ]
            return pa.StructArray.from_arrays(arrays, ["predicted", "confidence"])

        hashed = _hash_tokens(df.withColumn("_tokens", tokens), len(weights))
        prediction = predict_batch(F.unwrap_udt("_features")["indices"])
        return hashed.select(*df.columns, prediction.alias("_best")).select(
            *df.columns, "_best.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        draft = SnapshotStore(spark, path).draft()
        self.regression.save(draft.location("regression"))
        draft.commit(labels=list(self.labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenClassifier:
        """Load the latest model version from ``path``."""
        version = SnapshotStore(spark, path).current()
        regression = LogisticRegressionModel.load(version.location("regression"))
        return cls(regression, tuple(version.notes["labels"]))


def _hash_tokens(df: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df)
