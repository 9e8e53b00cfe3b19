"""Learning a book's declared language from its body text (MLlib naive Bayes)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import header
from quire.functions.text import strip_boilerplate

FEATURES = 1 << 18
HEADER_LINE = r"(?m)^[ \t\ufeff]*[A-Za-z][A-Za-z ]{1,40}:.*$"


def language_classifier(
    books: DataFrame, seed: int = 7, train_share: float = 0.8, max_labels: int = 50
) -> DataFrame:
    """`(file_name, label, held_out, predicted_language)` for every loaded book.

    The label is the declared language, lower-cased, from the header; features
    are hashed word counts of the body only.  A book without a start marker keeps
    its header in the body, so lines of the form `Label: value` are removed too.
    The model holds a vector for each label it learns, so it learns the
    `max_labels` most frequent ones; labels are free text and their number has no bound.
     A hash of the row and `seed` picks `train_share` of the
    labelled rows for training, the same rows on every run and partitioning; the
    other labelled rows are held out.  A multinomial naive Bayes model predicts
    one of the training labels for every row.
    """
    rows = books.select(
        "file_name",
        F.lower(header.language(F.col("text"))).alias("label"),
        F.regexp_replace(strip_boilerplate(F.col("text")), HEADER_LINE, "").alias("body"),
        (F.pmod(F.xxhash64("file_name", "text", F.lit(seed)), F.lit(1000)) < int(train_share * 1000)).alias(
            "in_sample"
        ),
    )
    labelled = F.col("label").isNotNull()
    training = rows.where(labelled & F.col("in_sample"))
    frequent = training.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_labels)
    training = training.join(F.broadcast(frequent.select("label")), "label", "left_semi")
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="body", outputCol="tokens", pattern=r"[^\p{L}]+", minTokenLength=2)
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES)
    bayes = NaiveBayes(featuresCol="features", labelCol="label_index", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[indexer, tokens, hashed, bayes]).fit(training)
    labels = model.stages[0].labels
    named = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=labels)
    scored = named.transform(model.transform(rows.withColumn("label_for_index", F.col("label"))))
    return scored.select(
        "file_name",
        "label",
        (labelled & ~F.col("in_sample")).alias("held_out"),
        "predicted_language",
    )
