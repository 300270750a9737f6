"""Words in review messages and the scores they go with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact import share

# A letter with all letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def bad_review_words(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per word: orders whose message has it and their share of bad reviews, for all and for on-time orders.

    ``reviews`` holds the chosen review of each order with its message (see
    ``latest_review``'s ``extra_columns``).  Words are in lower case with their
    accents, and count once per message.  Words that are frequent among bad
    reviews of punctual orders point to complaints other than lateness.
    """
    told = (fact.where("review_score is not null").select("order_id", "is_late", "is_bad_review")
            .join(reviews.where("review_comment_message is not null").select("order_id", "review_comment_message"), "order_id"))
    words = F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower)
    each = told.select(F.explode(F.array_distinct(words)).alias("word"), "is_late", "is_bad_review")
    bad, on_time = F.col("is_bad_review") == 1, F.col("is_late") == 0
    return each.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), share(F.count_if(bad), F.count(F.lit(1))).alias("bad_rate"),
        F.count_if(on_time).alias("on_time_reviews"), share(F.count_if(bad & on_time), F.count_if(on_time)).alias("on_time_bad_rate"))
