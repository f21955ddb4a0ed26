"""Searching the catalogue by words, best matches first.

The index has one entry per word and product and is sorted by word, so a search
reads only the parts of its files that hold its words.  Products are ranked by
BM25: a word counts more the fewer products have it and the more often this
one does, with less weight in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_small

# Letters with their combining marks, and digits, of any script.
WORD = r"(?:\p{L}\p{M}*|\p{Nd})+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@dataclass
class WordIndex:
    """The two tables a search needs."""

    entries: DataFrame   # word, product_id, times, length; sorted by word
    catalogue: DataFrame  # one row: products, mean_length


def words_of(text: F.Column) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_index(products: DataFrame) -> WordIndex:
    """The index of names, brands and descriptions, to be written once per catalogue.

    Ranges are cut by word and product, so a word that most products have is
    spread over files.
    """
    texts = products.select("product_id", words_of(F.concat_ws(" ", "name", "brand", "description")).alias("words"))
    sized = texts.withColumn("length", F.size("words"))
    entries = (sized.select("product_id", "length", F.explode("words").alias("word"))
               .groupBy("word", "product_id", "length").agg(F.count(F.lit(1)).alias("times"))
               .select("word", "product_id", "times", "length")
               .repartitionByRange("word", "product_id").sortWithinPartitions("word", "product_id"))
    catalogue = sized.agg(F.count(F.lit(1)).alias("products"), F.avg("length").alias("mean_length"))
    return WordIndex(entries, catalogue)


def search_products(index: WordIndex, searches: list[str], k: int = 20) -> DataFrame:
    """search, rank_no, product_id, score: the ``k`` best products for each search.

    Ties go to the lower product id.  A product needs at least one of the
    words; a search without any known word gives no rows.
    """
    spark = index.entries.sparkSession
    asked = spark.createDataFrame([(s,) for s in searches], "search string").select(
        "search", F.explode(words_of(F.col("search"))).alias("word"))
    words = [r.word for r in asked.select("word").distinct().collect()]
    found = index.entries.where(F.col("word").isin(words))
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rows = found.join(F.broadcast(rarity), "word").join(broadcast_small(asked), "word")
    products, mean_length = (index.catalogue.select(c).scalar() for c in ("products", "mean_length"))
    weight = F.log1p((products - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    score = weight * (SATURATION + 1) * F.col("times") / (F.col("times") + damped)
    scored = rows.groupBy("search", "product_id").agg(F.sum(score).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "product_id")
    return (scored.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= k)
            .select("search", "rank_no", "product_id", "score"))


PRODUCT_SEARCH_SQL = r"""
WITH words AS (
  SELECT product_id, regexp_extract_all(lower(concat_ws(' ', name, brand, description)),
                                        '(?:\p{L}\p{M}*|\p{Nd})+') AS words FROM products),
size AS (SELECT count(*) AS n, avg(len(words)) AS a FROM words),
entries AS (SELECT product_id, len(words) AS l, unnest(words) AS word FROM words),
counts AS (SELECT word, product_id, l, count(*) AS f FROM entries GROUP BY ALL),
asked AS (SELECT search, unnest(string_split(search, ' ')) AS word FROM
          (VALUES ('norvale hoodie'), ('light water repellent anorak'), ('légère cardigan')) v(search)),
scores AS (
  SELECT search, product_id, sum(ln(1 + (size.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * f
                                 / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
  FROM asked JOIN counts USING (word) JOIN (SELECT word, count(*) AS n FROM counts GROUP BY word) h USING (word), size
  GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, product_id) AS INT) AS rank_no,
       product_id, score FROM scores QUALIFY rank_no <= 20
"""
