"""Quality rules for texts: fixed counts, and the distance of a text from its language.

Two histograms of a text are compared with those of all texts of its language by Jensen-Shannon
distance: the classes of its characters, and its use of the language's most common words. Text
that is no prose of that language, such as tables, code, keyword lists or noise, lies far from
both. Short texts have unsteady histograms, so a least length guards the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import pinned, small

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
CLASSES = ("upper", "letter", "digit", "space", "other")
COMMON_WORDS = 100
# Greatest distances from the language, between 0 (equal) and 1 (nothing in common).
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.48
# Texts of fewer words, and languages of fewer texts, are not compared.
LEAST_WORDS, LEAST_TEXTS = 50, 20


def _repeated_words(df: DataFrame, size: int = 5) -> DataFrame:
    """Add n_repeat_words: the words inside windows of ``size`` words found twice or more.

    Equal windows meet by sorting their hashes with their positions; texts without any are spared that.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    window = F.transform(F.sequence(F.lit(0), F.col("n_words") - size),
                         lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(size)]))
    df = df.withColumn("hashes", hashes) \
        .withColumn("windows", F.when(F.col("n_words") >= size, window)) \
        .withColumn("ranked", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))

    def repeats(item: Column, i: Column) -> Column:
        return F.coalesce(F.get("ranked", i - 1)["hash"] == item["hash"], F.lit(False)) \
            | F.coalesce(F.get("ranked", i + 1)["hash"] == item["hash"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("ranked", repeats), lambda item: item["at"]))
    covered = F.transform("starts", lambda at, i: F.least(F.lit(size), F.coalesce(F.get("starts", i + 1) - at, F.lit(size))))
    total = F.aggregate(covered, F.lit(0), lambda total, words: total + words)
    return df.withColumn("starts", starts).withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")) \
        .drop("hashes", "windows", "ranked", "starts")


def _measures(docs: DataFrame) -> DataFrame:
    """Counts of each text, and the shares of its character classes."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", text.alias("text"), "lang", F.xxhash64("text").alias("text_key"))
    df = df.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0)) \
        .withColumn("lines", F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))) \
        .withColumn("marks", F.regexp_replace("text", r"\p{L}+", "")) \
        .withColumns({"n_words": F.size("words"), "n_chars": F.length("text"),
                      "word_chars": F.length(F.array_join("words", "")).cast("long"),
                      "n_symbols": F.regexp_count("marks", F.lit(SYMBOLS)).cast("long"),
                      "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                      "n_upper": F.length(F.regexp_replace("text", r"\P{Lu}+", "")),
                      "n_marks": F.length("marks"),
                      "n_digits": F.length("marks") - F.length(F.regexp_replace("marks", r"\p{N}+", ""))})
    df = _repeated_words(df.drop("text", "lines", "marks"))
    space = F.col("n_chars") - F.col("word_chars")
    counts = {"upper": F.col("n_upper"), "letter": F.col("n_chars") - F.col("n_marks") - F.col("n_upper"),
              "digit": F.col("n_digits"), "space": space, "other": F.col("n_marks") - F.col("n_digits") - space}
    return df.select("doc_id", "lang", "text_key", F.col("n_words").cast("long").alias("n_words"), "word_chars",
                     "n_symbols", "n_dup_lines", "n_repeat_words",
                     *[F.try_divide(counts[c], F.col("n_chars")).alias(c) for c in CLASSES])


def divergence(p: Column, q: Column) -> Column:
    """What one class with shares p and q adds to the Jensen-Shannon divergence, in bits."""
    def half(share: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (p + q)) / 2).otherwise(0.0)

    return half(p) + half(q)


def _distance(total: Column) -> Column:
    return F.round(F.sqrt(F.greatest(total, F.lit(0.0))), 6)


def common_word_distances(docs: DataFrame) -> DataFrame:
    """Per text_key and lang of ``docs`` (text_key, lang, text): word_distance.

    The histogram has a class for each of the language's ``COMMON_WORDS`` most common words, and one
    for all others. Words are runs of letters in lower case.
    """
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    words = docs.select("text_key", "lang", F.explode(letters).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS)
    usual = pinned(common.join(small(totals), "lang").select("lang", "word", (F.col("n") / F.col("total")).alias("usual")))
    others = usual.groupBy("lang").agg((1 - F.sum("usual")).alias("others"))

    # A text has one row here for each common word it holds, and one for all of its other words.
    held = words.join(small(usual), ["lang", "word"], "left") \
        .groupBy("text_key", "lang", F.when(F.col("usual").isNotNull(), F.col("word")).alias("word"), "usual") \
        .agg(F.count("*").alias("n"))
    texts = held.groupBy("text_key", "lang").agg(F.sum("n").alias("total"),
                                                 F.collect_list(F.struct("n", "usual")).alias("held"))
    found = F.transform("held", lambda x: F.struct((x["n"] / F.col("total")).alias("p"),
                                                   F.coalesce(x["usual"], F.col("others")).alias("q")))
    # A common word that the text lacks adds half of its usual share.
    total = F.aggregate("found", F.lit(0.5), lambda total, x: total + divergence(x["p"], x["q"]) - x["q"] / 2)
    return texts.join(small(others), "lang").withColumn("found", found) \
        .select("text_key", "lang", _distance(total).alias("word_distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, the measures of its text, base_failed and kept.

    n_words counts runs without white space, word_chars their code points, n_symbols the characters
    of ``SYMBOLS``, n_dup_lines the lines with a word that equal an earlier line, and n_repeat_words
    the words in windows of five that occur twice or more. base_failed: fewer than ten words, or more
    than a fifth of them repeated. Other texts are kept unless character_distance or word_distance
    exceeds its limit. Both are null, and nothing is dropped for them, if a text has fewer than
    ``LEAST_WORDS`` words, no language, or a language of fewer than ``LEAST_TEXTS`` texts.

    A null text has no words. Repeated rows and doc_ids are judged row by row; an empty table gives
    no rows. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    measured = pinned(_measures(docs))
    usual = measured.where(F.col("lang").isNotNull()).groupBy("lang").agg(
        F.count("*").alias("texts"), *[F.avg(c).alias(f"usual_{c}") for c in CLASSES]) \
        .where(F.col("texts") >= LEAST_TEXTS)
    distances = common_word_distances(docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
                                      .withColumn("text_key", F.xxhash64("text")))
    compared = F.col("texts").isNotNull() & (F.col("n_words") >= LEAST_WORDS)
    characters = sum((divergence(F.col(c), F.col(f"usual_{c}")) for c in CLASSES), F.lit(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE) \
        & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE)
    return measured.join(small(usual), "lang", "left").join(distances, ["text_key", "lang"], "left") \
        .withColumn("character_distance", F.when(compared, _distance(characters))) \
        .withColumn("word_distance", F.when(compared, F.col("word_distance"))) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & near).alias("kept"), "character_distance", "word_distance")
