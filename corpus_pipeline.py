"""From raw documents to a training mix: each stage filters or rewrites what the one before kept.

``STAGES`` names the stages in order. Each takes (spark, docs, root) and returns the next
documents; ``root`` is the folder of the tables. ``run`` applies all of them, writing every result
to the shared work folder, so a lost executor never costs more than one stage.

The documents need the columns doc_id, text and lang; all others pass through unchanged, whatever
their names, but for n_chars, which follows the text where it is cut. A null text has no letters, so
the first stage drops it. An empty table passes through every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import decontaminate
from marquee.llm.domain_mixing import mix_to_targets
from marquee.llm.language_id import UNDETERMINED, fit_languages, identify_language
from marquee.llm.ngram_join import similar_groups
from marquee.llm.queries import DOMAIN_TARGETS, labelled_domains
from marquee.llm.repeated_strings import remove_repeated_strings
from marquee.llm.tables import pinned, small
from marquee.session import checkpoint_root

# Text that takes more bits than this in its best language is in none of the known ones.
MOST_BITS_PER_BYTE = 6.0


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with all their columns in one, ``row``, so that no name can clash."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, and those that no language explains."""
    found = identify_language(_packed(docs), fit_languages(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= MOST_BITS_PER_BYTE)
    return found.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones, once."""
    groups = similar_groups(docs, shingle=5, percent=80)
    copies = pinned(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    repeated = pinned(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(small(copies), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    again = small(repeated)
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long repeated strings out of the texts; drop documents of which nothing is left."""
    rest = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")
    cut = remove_repeated_strings(rest, ["row"]).where((F.col("n_removed") == 0) | (F.trim("kept_text") != ""))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a ten-word phrase of a benchmark item."""
    found = decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = pinned(found.where("contaminated").select("text_key").distinct())
    return _packed(docs).withColumn("text_key", F.xxhash64("text")).join(small(leaks), "text_key", "left_anti") \
        .select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add to each document its rate: how often training should see it for the wanted mix.

    The new column is called mix_rate if the documents have a rate already.
    """
    labels = labelled_domains(spark.read.parquet(f"{root}/labels.parquet"))
    rates = mix_to_targets(docs, labels, DOMAIN_TARGETS).groupBy("doc_id").agg(F.avg("rate").alias("rate"))
    name = "rate"
    while name in docs.columns:
        name = f"mix_{name}"
    packed = _packed(docs)
    return packed.join(rates, packed["doc_id"].eqNullSafe(rates["doc_id"])).where("rate > 0") \
        .select("row.*", F.col("rate").alias(name))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("domain_mix", mix_domains),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; the result has their columns and rate."""
    work = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
