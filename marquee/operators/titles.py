"""Report titles: cleaned raw titles, with spelling variants merged by an alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.functions import clean_title
from marquee.operators.groups import connected_groups


def with_film(df: DataFrame, aliases: DataFrame, raw: str = "film_raw",
              out: str = "film") -> DataFrame:
    """Add ``out``: the cleaned title of ``raw``, replaced once through the alias table.

    ``variant`` is unique in the alias table, so the left join never adds rows.
    Aliases are a short curated list; the planner broadcasts it under the
    broadcast threshold.
    """
    lookup = aliases.select(F.col("variant").alias("_alias_variant"),
                            F.col("film").alias("_alias_film"))
    cleaned = df.withColumn(out, clean_title(raw))
    joined = cleaned.join(lookup, cleaned[out] == lookup["_alias_variant"], "left")
    return joined.withColumn(out, F.coalesce("_alias_film", out)).drop(
        "_alias_variant", "_alias_film")


def clean_titles(screenings: DataFrame) -> DataFrame:
    """Distinct non-null raw titles with their cleaned title."""
    return (screenings.select("film_raw").where(F.col("film_raw").isNotNull()).distinct()
            .withColumn("film", clean_title("film_raw")))


def apply_aliases(screenings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct non-null cleaned titles (``title``) with the title reports use (``film``)."""
    titles = (clean_titles(screenings).select(F.col("film").alias("title"))
              .where(F.col("title").isNotNull()).distinct())
    lookup = aliases.select(F.col("variant").alias("title"), F.col("film").alias("_alias_film"))
    return titles.join(lookup, "title", "left").select(
        "title", F.coalesce("_alias_film", "title").alias("film"))


def similar_titles(titles: DataFrame, least_length: int = 4) -> DataFrame:
    """Links (a, b) that connect all titles that differ by one inserted, deleted or replaced character.

    ``titles`` (title) are distinct. Titles shorter than ``least_length`` are not linked, nor are those
    that differ in a digit 0 to 9, which marks a sequel. A title is looked up by its forms with one
    character left out: a shorter title equals one of them, and two titles that differ in one place
    have the form without that place in common. So no pairs of titles are compared.
    """
    places = F.explode(F.sequence(F.lit(1), F.length("title")))
    shorter = titles.where(F.length("title") >= least_length).withColumn("place", places)
    left_out = F.substring("title", F.col("place"), F.lit(1))
    rest = F.concat(F.substring("title", F.lit(1), F.col("place") - 1),
                    F.substring("title", F.col("place") + 1, F.length("title")))
    forms = shorter.where(~left_out.rlike("[0-9]")).select("title", "place", rest.alias("form"))
    inserted = forms.where(F.length("form") >= least_length).select(F.col("title").alias("a"), F.col("form").alias("b")) \
        .join(titles.select(F.col("title").alias("b")), "b", "left_semi")
    # all titles of a form and place are alike, so links to the first of them are enough
    first = forms.groupBy("place", "form").agg(F.min("title").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = forms.join(first, ["place", "form"]).select(F.col("title").alias("a"), "b").where("a <> b")
    return inserted.select("a", "b").unionByName(replaced).distinct()


def alias_candidates(screenings: DataFrame) -> DataFrame:
    """Titles that look like spelling variants of another, as proposals for the alias table.

    Titles linked by ``similar_titles`` form a group; its main title is the one with most screening
    rows, the first in order among equals. One row per other title.
    """
    raw = screenings.groupBy("film_raw").agg(F.count(F.lit(1)).alias("n"))
    counts = raw.groupBy(clean_title("film_raw").alias("title")).agg(F.sum("n").alias("title_rows")) \
        .where(F.col("title").isNotNull()).checkpoint()
    groups = connected_groups(similar_titles(counts.select("title"))).withColumnRenamed("node", "title")
    members = groups.join(counts, "title").checkpoint()
    main = members.groupBy("root").agg(F.min(F.struct((-F.col("title_rows")).alias("rank"), "title")).alias("main"))
    return members.join(main, "root").where(F.col("title") != F.col("main.title")).select(
        "title", F.col("main.title").alias("main_title"), "title_rows", (-F.col("main.rank")).alias("main_rows"))
