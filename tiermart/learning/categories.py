"""Product category prediction from product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from tiermart.functions.text import ascii_lower
from tiermart.operators.joins import lookup
from tiermart.operators.latest import top_n_per_key
from tiermart.storage.scratch import pin

# Sentinel token added to every name. Its rule is the fallback: the most frequent category.
_DEFAULT_RULE_WORD = ""


def _explode_words(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct word of at least two letters.

    Model numbers are skipped because they carry no signal.
    """
    name = ascii_lower(coalesce("product_name", lit("")))
    words = regexp_extract_all(name, lit(r"\p{L}{2,}"), 0)
    return products.withColumn(
        "word", explode(array_union(words, lit([_DEFAULT_RULE_WORD])))
    )


def _learn_rules(training: DataFrame) -> DataFrame:
    """Return each word's most frequent category and its share, smoothed to penalise rare words."""
    top_category = F.max(struct("count", "category"))
    confidence = top_category["count"] / (F.sum("count") + 1)
    return (
        _explode_words(training)
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(
            top_category["category"].alias("predicted_category"),
            when(col("word") == _DEFAULT_RULE_WORD, 0)
            .otherwise(confidence)
            .alias("confidence"),
        )
    )


def predict_categories(products: DataFrame, held_out: Column) -> DataFrame:
    """Assign each product the `predicted_category` of the highest-confidence word in its name.

    This is a decision list (Yarowsky, 1994). Unlike additive models, it doesn't let brands and
    adjectives outweigh the word that identifies the product type. It is trained on labelled
    products that are not `held_out`, so the holdout set can be used to measure accuracy.
    Predictions are null if there is no training data.
    """
    is_labelled = isnotnull("category")
    output_cols = ["product_id", "category", "held_out"]
    dataset = pin(
        products.withColumn("held_out", is_labelled & held_out).select(
            *output_cols, "product_name"
        )
    )
    training = dataset.filter(is_labelled & ~col("held_out"))
    candidates = lookup(_explode_words(dataset), _learn_rules(training), ["word"])
    by_confidence = [desc_nulls_last("confidence"), asc("word")]
    predictions = top_n_per_key(candidates, ["product_id"], by_confidence, 1, "nth")
    return predictions.select(*output_cols, "predicted_category")
