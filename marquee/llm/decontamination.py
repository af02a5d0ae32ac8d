"""Benchmark decontamination with a positional inverted index.

The benchmark is cut into phrases of consecutive words. The index stores where the rarest term of
each phrase stands in the training texts, together with the words around it, so it stays small
however common the other terms are. A phrase occurs where the words around its rarest term agree
once offsets are taken into account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import pinned, small

# ASCII other than letters and digits separates words; every other character belongs to one.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: Column) -> Column:
    """Lower-cased words; the first or last entry is empty where a separator is at that end."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)


def term_count(words: Column) -> Column:
    """Number of words among ``terms``."""
    ends = (F.element_at(words, 1) == "").cast("int") \
        + ((F.element_at(words, -1) == "") & (F.size(words) > 1)).cast("int")
    return (F.size(words) - ends).cast("long")


def phrases(items: DataFrame, size: int) -> DataFrame:
    """Distinct runs of ``size`` words (phrase) with the items that hold them (item_ids).

    An item of fewer words is one phrase; one without words has none.
    """
    words = F.array_remove(terms(F.col("text")), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.select("item_id", words.alias("words")).where(F.size("words") > 0) \
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("phrase")) \
        .groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))


def find_phrases(docs: DataFrame, items: DataFrame, size: int = 10,
                 near_terms: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Where phrases of ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns two tables. The first has a row per document: doc_id, text_key (a hash of the text),
    n_words and copies, the number of equal rows. The second has a row per occurrence: doc_id,
    text_key, start, length, item_ids and exact. With ``near_terms``, places that hold at least
    so many different terms of a phrase around its rarest one are returned too, with exact false.
    """
    wanted = pinned(phrases(items, size).withColumn("phrase_id", F.xxhash64("phrase")))
    places = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    known = small(places.select("term").distinct())
    counts = docs.select(F.explode_outer(terms(F.col("text"))).alias("term")).join(known, "term") \
        .groupBy("term").count()
    # A phrase with a term that no text has can't occur as it stands, but nearly.
    rarest = places.join(counts, "term", "left" if near_terms is None else "inner").groupBy("phrase_id").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rarest")) \
        .where(F.col("rarest.count") > 0)
    anchored = pinned(wanted.join(rarest, "phrase_id")
                      .select("phrase", "item_ids", "rarest.term", "rarest.offset"))

    marks = small(anchored.select("term").distinct()).withColumn("indexed", F.lit(True))
    around = F.slice("words", F.greatest(F.col("at") - size + 2, F.lit(1)),
                     F.least(F.col("at") + 1, F.lit(size)) + size - 1)
    index = pinned(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), terms(F.col("text")).alias("words"))
        .select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "term"))
        .join(marks, "term", "left").where(F.col("indexed") | (F.col("at") == 0))
        .select("doc_id", "text_key", "at", F.when(F.col("indexed"), F.col("term")).alias("term"),
                F.when(F.col("at") == 0, term_count(F.col("words"))).alias("n_words"),
                F.when(F.col("indexed"), F.array_join(around, " ")).alias("around")))
    texts = index.where(F.col("at") == 0).groupBy("doc_id", "text_key") \
        .agg(F.max("n_words").alias("n_words"), F.count("*").alias("copies"))

    near = F.split("around", " ")
    begin = F.least(F.col("at"), F.lit(size - 1)) - F.col("offset") + 1
    exact = (begin > 0) & (F.slice(near, F.greatest(begin, F.lit(1)), F.size("phrase")) == F.col("phrase"))
    found = index.where(F.col("term").isNotNull()).join(anchored, "term").withColumn("exact", exact)
    if near_terms is None:
        found = found.where("exact")
    else:
        found = found.where(F.col("exact") | (F.size(F.array_intersect(near, "phrase")) >= near_terms))
    return texts, found.select("doc_id", "text_key", (F.col("at") - F.col("offset")).alias("start"),
                               F.size("phrase").alias("length"), "item_ids", "exact")


def decontaminate(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items, one row for each row of ``docs``.

    Returns doc_id, text_key, n_words, n_hit (words inside any occurring phrase), n_items (items
    with one), items_sha256 (of their ids sorted as strings and joined by commas) and
    contaminated. Null or empty texts have no words and are clean, as is everything when the
    benchmark is empty. Other columns are ignored.
    """
    texts, found = find_phrases(docs, items, size)
    key = [F.struct("doc_id", "text_key").alias("text")]
    found = pinned(found.select(*key, "start", "length", "item_ids"))
    hits = found.select("text", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")) \
        .distinct().groupBy("text").agg(F.count("*").alias("n_hit"))
    leaked = found.select("text", F.explode("item_ids").alias("item")).distinct() \
        .groupBy("text").agg(F.array_sort(F.collect_list("item")).alias("items"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return texts.select(*key, "n_words", "copies").join(hits, "text", "left").join(leaked, "text", "left").select(
        "text.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")) \
        .drop("copy")
