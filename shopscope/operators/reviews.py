"""What customers write about products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import strip_ws

# Full-width forms (U+FF01 to U+FF5E) and the plain characters they stand for.
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F)))
_PLAIN = "".join(map(chr, range(0x21, 0x7F)))
_BETWEEN_PHRASES = r"[\p{IsWhite_Space}\p{P}]+"


def phrases(text: str | Column) -> Column:
    """The different stretches of ``text`` between white space and punctuation, in
    plain lower-case characters. Emoji and other symbols belong to them."""
    plain = F.lower(F.translate(text, _WIDE, _PLAIN))
    return F.filter(F.array_distinct(F.split(plain, _BETWEEN_PHRASES)), lambda phrase: phrase != "")


def review_phrases(orders: DataFrame, products: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Phrases found in at least ``min_reviews`` reviews of a category, with the mean
    score of those reviews and of all the category's reviews.

    Copies of an order are one review. Reviews of unknown products form a group of
    their own.
    """
    reviews = (
        orders.where("review_content IS NOT NULL AND review_score IS NOT NULL")
        .select("order_id", strip_ws("product_id").alias("product_id"), F.col("review_score").cast("double").alias("score"), phrases("review_content").alias("phrases"))
        .dropDuplicates(["order_id"])
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    # An empty phrase stands for the review as a whole, so one pass gives both means.
    found = reviews.select("category", "score", F.explode(F.array_append("phrases", "")).alias("phrase"))
    found = found.groupBy("category", "phrase").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_score"))
    whole = found.where("phrase = ''").select(F.col("category").alias("of"), F.col("avg_score").alias("category_score"))
    listed = found.where((F.col("phrase") != "") & (F.col("reviews") >= min_reviews))
    # One row for each category.
    return listed.join(F.broadcast(whole), F.col("category").eqNullSafe(F.col("of"))).drop("of")
