"""Predict a product's category from its name and price."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.frames import alias_columns

_PRICE_BANDS_PER_DOUBLING = 1.5
_SMOOTHING = 0.5


def suggest_categories(
    training_df: DataFrame, products: DataFrame, hash_buckets: int = 1 << 20
) -> DataFrame:
    """Add a ``predicted_category`` and the model's ``confidence`` to ``products``.

    Trains Naive Bayes on the ``category`` of ``training_df``, which needs only counts and no
    iterations. All words and price bands are used, hashed into ``hash_buckets`` to bound the
    model size. Both new columns are null if the training set is empty.
    """
    if training_df.isEmpty():
        null_predictions = (
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        )
        return products.selectExpr("*", *null_predictions)
    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=hash_buckets),
        NaiveBayes(featuresCol="counts", smoothing=_SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(_add_hashed_terms(training_df, hash_buckets))
    indexer, vectorizer, classifier = model.stages
    scored_df = classifier.transform(
        vectorizer.transform(_add_hashed_terms(products, hash_buckets))
    )
    return scored_df.select(
        *products.columns,
        *alias_columns(
            predicted_category=F.get(
                F.lit(indexer.labels), F.col("prediction").cast("int")
            ),
            confidence=F.array_max(vector_to_array("probability")),
        ),
    )


def _add_hashed_terms(products: DataFrame, hash_buckets: int) -> DataFrame:
    """Add ``terms``: the hash buckets of a product's words, its price band and a constant term."""
    words = F.regexp_extract_all(
        F.lower(F.ifnull("product_name", F.lit(""))), F.lit(r"(\p{L}+)")
    )
    extra_terms = F.array_compact(F.array(_price_band(), F.lit("any product")))
    buckets = F.transform(
        F.concat(words, extra_terms), lambda term: F.pmod(F.hash(term), hash_buckets)
    )
    return products.withColumn("terms", F.array_distinct(buckets).cast("array<string>"))


def _price_band() -> Column:
    band = F.floor(F.log2("price") * _PRICE_BANDS_PER_DOUBLING)
    return F.concat(F.lit("price band "), band.cast("string"))
