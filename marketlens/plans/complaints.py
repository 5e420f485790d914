"""What buyers complain about, read from the comments of their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import strip_accents
from marketlens.plans.sales import _english_categories
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables

#: Scores that count as a complaint.
LOW_SCORES = (1, 2)


def complaint_words_by_category(t: MarketTables) -> DataFrame:
    """Per product category and word: reviews that use the word, those with a low score, and the lift.

    Words are runs of letters in lower case without accents. A review counts once for each category among its order's
    products. ``lift`` compares the word's share of low scores with the category's; above 1 the word marks complaints.
    """
    words = F.array_distinct(F.regexp_extract_all(strip_accents(F.lower("review_comment_message")), F.lit(r"\p{L}+"), F.lit(0)))
    reviews = t.order_reviews.select(
        "order_id", F.coalesce(F.col("review_score").isin(*LOW_SCORES), F.lit(False)).alias("low"), words.alias("words")
    ).where(F.size("words") > 0)
    lines = t.order_items.select("order_id", "product_id").where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    categories = (
        lines.distinct()
        .join(_english_categories(t).where(F.col("category").isNotNull()), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    filed = materialize(reviews.join(categories, "order_id").select("category", "low", "words"), "filed_reviews")
    counts = F.count(F.lit(1)), F.count_if("low")
    totals = filed.groupBy("category").agg(counts[0].alias("all"), counts[1].alias("all_low"))
    used = filed.select("category", "low", F.explode("words").alias("word")).groupBy("category", "word")
    share = F.col("low_reviews").cast("double") / F.col("reviews")
    return (
        used.agg(counts[0].alias("reviews"), counts[1].alias("low_reviews"))
        .join(totals, "category")
        .select(
            "category",
            "word",
            "reviews",
            "low_reviews",
            F.try_divide(share, F.col("all_low").cast("double") / F.col("all")).alias("lift"),
        )
    )
