"""Corpus queries over the tables of a folder; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import decontaminate
from marquee.llm.domain_mixing import mix_to_targets
from marquee.llm.hamming_search import nearest_codes, sign_codes
from marquee.llm.language_id import fit_languages, identify_language
from marquee.llm.language_model import score_texts
from marquee.llm.ngram_join import similar_groups
from marquee.llm.passages import shared_passages
from marquee.llm.periodic_runs import collapse_runs
from marquee.llm.quality_rules import judge_quality
from marquee.llm.quality_sampling import resample_by_quality
from marquee.llm.repeated_strings import remove_repeated_strings
from marquee.llm.tables import pinned

# Wanted shares of the corpus, in tokens.
DOMAIN_TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = _table(spark, root, "documents")
    model = fit_languages(docs.where(_fold(3) != 1).select("text", "lang"))
    found = identify_language(docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document relative to texts labelled good, and which ones a draw of
    80 % of the corpus keeps. At most about 20,000 labelled texts serve as examples."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * labels.count() < 20_000 * 1_000_000
    examples = labels.where(part).select("doc_id").distinct()
    return resample_by_quality(docs, docs.join(F.broadcast(examples), "doc_id", "left_semi"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest binary codes of every fiftieth vector among all vectors."""
    codes = pinned(sign_codes(_table(spark, root, "embeddings")))
    return nearest_codes(codes, codes.where(F.col("vec_id") % 50 == 0))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in ten-word phrases of benchmark items."""
    found = decontaminate(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.drop("text_key")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor") \
        .when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def domain_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should be seen for the corpus to hold the wanted shares of good,
    poor and toxic text."""
    return mix_to_targets(_table(spark, root, "documents"),
                          labelled_domains(_table(spark, root, "labels")), DOMAIN_TARGETS)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return remove_repeated_strings(_table(spark, root, "documents")).drop("kept_text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 on four-word shingles."""
    return similar_groups(_table(spark, root, "documents"), shingle=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of more than 50 words that documents share with others, word for word or nearly."""
    return shared_passages(_table(spark, root, "documents"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (_fold(10) != 0).alias("train"))
    return score_texts(docs).select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents read like prose of their language, and the counts behind it."""
    return judge_quality(_table(spark, root, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs its words have, the longest of them, and digests of all
    runs and of the text collapsed to the first period of each."""
    found = collapse_runs(docs)
    line = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    # longest first, then the smallest start and period
    order = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"])))
    longest = F.get(order, 0)
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.rank")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.rank") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
