"""Review texts: machine translation, the words that mark complaints, and ranked search.

Translation runs once per distinct text: Spark de-duplicates the messages,
hands them to a batch translator in Arrow batches (``mapInPandas``) and joins
the translations back, so repeated texts are translated once and the
translator never sees a whole table.  Any callable from a pandas Series of
texts to a Series of translations can be plugged in, for example a client for a
translation service; none is built in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.stored import stored
from feira.functions.workers import ship_by_value

Translator = Callable[[pd.Series], pd.Series]


def translate_column(
    df: DataFrame, column: str, output: str, translator: Translator
) -> DataFrame:
    """Add ``output`` holding the translation of ``column``; each distinct text is translated once."""
    texts = df.select(F.col(column).alias("_text")).where(F.col("_text").isNotNull()).distinct()

    ship_by_value(__name__)

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield pd.DataFrame({"_text": pdf["_text"], "_translation": translator(pdf["_text"]).astype(object)})

    translated = texts.mapInPandas(batches, "_text string, _translation string")
    joined = df.join(translated, df[column] == translated["_text"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_translation").alias(output))


def translate_reviews(reviews: DataFrame, translator: Translator, target: str = "en") -> DataFrame:
    """Reviews with an added ``review_translation_<target>`` of their comment message."""
    return translate_column(reviews, "review_comment_message", f"review_translation_{target}", translator)


# A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_words(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per word of titles and messages: how many low-score (1, 2) and high-score (4, 5) reviews contain it.

    Shares are of the reviews of that kind with any word; ``ratio`` is the low share over the high one, null for words
    that no high-score review contains.  Exact repeats of a review count once, and so do repeats of a word within one.
    """
    found = F.regexp_extract_all(F.concat_ws(" ", "review_comment_title", "review_comment_message"), F.lit(WORD), F.lit(0))
    reviews = (
        t["order_reviews"]
        .where("review_score in (1, 2, 4, 5)")
        .distinct()
        .select(F.col("review_score").isin(1, 2).alias("low"), F.array_distinct(F.transform(found, F.lower)).alias("words"))
        .where(F.size("words") > 0)
    )
    kinds = [F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews")]
    total = reviews.agg(F.struct(*kinds)).scalar()

    def share(kind: str):
        return F.coalesce(F.try_divide(F.col(kind), total[kind]), F.lit(0.0))

    counts = reviews.select("low", F.explode("words").alias("word")).groupBy("word").agg(*kinds)
    shares = counts.withColumns({"low_share": share("low_reviews"), "high_share": share("high_reviews")})
    return shares.withColumn("ratio", F.try_divide("low_share", "high_share"))


COMPLAINT_WORDS_SQL = r"""
WITH r AS (
  SELECT review_score < 3 AS low, list_distinct(list_transform(regexp_extract_all(
           concat_ws(' ', review_comment_title, review_comment_message), '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w))) AS words
  FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IN (1, 2, 4, 5))
), n AS (SELECT COUNT(*) FILTER (WHERE low) AS low, COUNT(*) FILTER (WHERE NOT low) AS high FROM r WHERE len(words) > 0),
w AS (
  SELECT word, COUNT(*) FILTER (WHERE low) AS low_reviews, COUNT(*) FILTER (WHERE NOT low) AS high_reviews
  FROM (SELECT low, unnest(words) AS word FROM r) GROUP BY 1
), s AS (
  SELECT w.*, COALESCE(low_reviews / NULLIF(n.low, 0), 0) AS low_share, COALESCE(high_reviews / NULLIF(n.high, 0), 0) AS high_share
  FROM w, n
)
SELECT *, low_share / NULLIF(high_share, 0) AS ratio FROM s
"""


SEARCHES = ("produto com defeito", "não chegou", "entrega atrasou")


@dataclass
class ReviewIndex:
    """An inverted index: for each word the reviews that hold it, side by side on disk.

    ``postings`` has word, row (a number for the review), review_id, order_id, n_words of the review and the word's
    occurrences in it; ``reviews`` and ``mean_words`` are the number of reviews with words and their mean length.
    """

    postings: DataFrame
    reviews: int
    mean_words: float


def index_reviews(reviews: DataFrame) -> ReviewIndex:
    """Index the words of titles and messages; exact repeats of a review count once.

    Postings are dealt out and sorted by word, so that a search reads those of its own words.  A frequent word fills
    several files, none of which holds more than its share.
    """
    found = F.regexp_extract_all(F.concat_ws(" ", "review_comment_title", "review_comment_message"), F.lit(WORD), F.lit(0))
    texts = reviews.distinct().select("review_id", "order_id", F.transform(found, F.lower).alias("words")).where(F.size("words") > 0)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "review-words")
    counts = texts.select("row", "review_id", "order_id", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    postings = counts.groupBy("word", "row", "review_id", "order_id", "n_words").agg(F.count("*").alias("occurrences"))
    postings = stored(postings.repartitionByRange("word", "row").sortWithinPartitions("word"), "review-index")
    total = texts.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    return ReviewIndex(postings, total["n"], total["mean"] or 1.0)


def ranked_reviews(index: ReviewIndex, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` reviews that fit each search best: rare words count more, and repeats less in long reviews.

    Reviews without any of the words never appear.  Equal scores go by review_id and order_id.
    """
    spark = index.postings.sparkSession
    asked = spark.createDataFrame([(s,) for s in searches], "search string")
    words = F.array_distinct(F.transform(F.regexp_extract_all("search", F.lit(WORD), F.lit(0)), F.lower))
    asked = asked.select("search", F.explode(words).alias("word"))
    postings = index.postings.where(F.col("word").isin([r["word"] for r in asked.select("word").distinct().collect()]))
    holders = postings.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.ln(1 + (index.reviews - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = 1.2 * (0.25 + 0.75 * F.col("n_words") / index.mean_words)
    weight = rarity * 2.2 * F.col("occurrences") / (F.col("occurrences") + damping)
    scores = postings.join(holders.join(asked, "word"), "word").groupBy("search", "row", "review_id", "order_id").agg(F.round(F.sum(weight), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "review_id", "order_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("search", "rank", "review_id", "order_id", "score")


def search_reviews(t: Mapping[str, DataFrame], searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The ten reviews that fit each of ``searches`` best."""
    return ranked_reviews(index_reviews(t["order_reviews"]), searches)


SEARCH_REVIEWS_SQL = r"""
WITH r AS (
  SELECT review_id, order_id, row_number() OVER () AS row, list_transform(regexp_extract_all(
           concat_ws(' ', review_comment_title, review_comment_message), '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w)) AS words
  FROM (SELECT DISTINCT * FROM order_reviews)
), w AS MATERIALIZED (SELECT * FROM r WHERE len(words) > 0),
p AS (SELECT row, review_id, order_id, len(words) AS l, unnest(words) AS word FROM w),
f AS MATERIALIZED (SELECT row, review_id, order_id, l, word, COUNT(*) AS f FROM p GROUP BY ALL),
n AS (SELECT word, COUNT(*) AS n FROM f GROUP BY 1),
s(search) AS (VALUES ('produto com defeito'), ('não chegou'), ('entrega atrasou')),
q AS (SELECT search, unnest(string_split(search, ' ')) AS word FROM s),
g AS (
  SELECT search, row, review_id, order_id, ROUND(SUM(ln(1 + ((SELECT COUNT(*) FROM w) - n + 0.5) / (n + 0.5)) * 2.2 * f
           / (f + 1.2 * (0.25 + 0.75 * l / (SELECT AVG(len(words)) FROM w)))), 6) AS score
  FROM q JOIN n USING (word) JOIN f USING (word) GROUP BY ALL
)
SELECT search, CAST(row_number() OVER o AS INTEGER) AS rank, review_id, order_id, score FROM g
WINDOW o AS (PARTITION BY search ORDER BY score DESC, review_id, order_id) QUALIFY row_number() OVER o <= 10
"""
