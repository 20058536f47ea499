"""A bag-of-tokens classifier and the train/test split shared by all models."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    create_map,
    lit,
    map_from_arrays,
    substring,
    when,
)

from hopstrata.operators.counts import count_by
from hopstrata.storage.workspace import checkpoint

# Ids are random hex strings, so these suffixes give a deterministic 25% holdout set.
TEST_ID_SUFFIXES = ("0", "1", "2", "3")

# Tokens are hashed into a fixed number of features, so the model does not grow with the data.
NUM_FEATURES = 2**13

MAX_ITERATIONS = 20
# L1 (lasso) penalty, because most words in a brewery name are uninformative.
REGULARISATION = 0.01


def assign_split(is_labelled: Column) -> Column:
    """Assign unlabelled listings to ``fill``, and the rest to ``test`` or ``train`` by id."""
    is_holdout = substring("id", -1, 1).isin(*TEST_ID_SUFFIXES)
    return when(is_labelled, when(is_holdout, "test").otherwise("train")).otherwise(
        "fill"
    )


def fit_predict_probabilities(df: DataFrame, label_column: str) -> DataFrame:
    """Fit a classifier on the ``tokens`` of rows whose ``usage`` is ``train``, then score all rows.

    Adds ``probabilities``, a map from each training label to its probability, or null if there are
    no training rows. The values of ``label_column`` must come from a small, fixed set.
    """
    df = checkpoint(df)
    train_df = df.filter(col("usage") == "train")
    labels = sorted(
        value for (value,) in train_df.select(label_column).distinct().collect()
    )
    if not labels:
        label_type = df.schema[label_column].dataType.simpleString()
        return df.withColumn(
            "probabilities", lit(None).cast(f"map<{label_type},double>")
        )
    if len(labels) == 1:
        return df.withColumn("probabilities", create_map(lit(labels[0]), lit(1.0)))

    model = _fit(
        train_df.withColumn("label", array_position(lit(labels), col(label_column)) - 1)
    )
    probabilities = map_from_arrays(lit(labels), vector_to_array("probability"))
    return model.transform(df).select(*df.columns, probabilities.alias("probabilities"))


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on deduplicated examples, weighted by their counts."""
    vectorizer = HashingTF(
        inputCol="tokens", outputCol="features", binary=True, numFeatures=NUM_FEATURES
    )
    lr_model = LogisticRegression(
        weightCol="n",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
        elasticNetParam=1,
        tol=1e-4,
    ).fit(checkpoint(count_by(vectorizer.transform(train_df), ["features", "label"])))
    # Drop the training summary: it references the session, which cannot be serialized to
    # executors once any code in it has used an Observation.
    lr_model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([vectorizer, lr_model])
