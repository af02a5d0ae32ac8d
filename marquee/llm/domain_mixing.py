"""Mixing a corpus to target domain weights with soft domain membership.

A classifier learnt from a table of labelled documents gives each document a probability for
every domain. Nonnegative rates, one per document, are then fitted by projected gradient descent
so that the tokens each domain can expect match its target.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import pinned


def _features(docs: DataFrame, columns: list[str], size: int) -> DataFrame:
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    hashing = HashingTF(numFeatures=size, binary=True, inputCol="words", outputCol="features")
    return hashing.transform(docs.select(*columns, words.alias("words"))) \
        .select(*columns, F.size("words").cast("long").alias("n_tokens"), "features")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      examples: int = 20_000, features: int = 1 << 15) -> DataFrame:
    """Per row: doc_id, n_tokens and posteriors, an array in the order of ``domains``.

    ``labelled`` has doc_id and domain. About ``examples`` labelled documents, chosen by a hash of
    doc_id, train a logistic regression on hashed words. With fewer than two domains among them,
    the posteriors are their shares of the labelled rows, or equal shares without any.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = pinned(known.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * known.count() < examples * 1_000_000))
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    train = pinned(_features(docs.join(F.broadcast(chosen), "doc_id"), ["doc_id", "domain"], features)
                   .select("features", index.cast("double").alias("label")))
    counts = {int(label): count for label, count in train.groupBy("label").count().collect()}
    texts = _features(docs, ["doc_id"], features)
    if len(counts) < 2:
        shares = [counts.get(k, 0 if counts else 1) / max(sum(counts.values()), 1 if counts else len(domains))
                  for k in range(len(domains))]
        return texts.select("doc_id", "n_tokens", F.array(*map(F.lit, shares)).cast("array<double>").alias("posteriors"))
    model = LogisticRegression(family="multinomial", maxIter=25, regParam=1e-3).fit(train)
    posteriors = vector_to_array("probability")
    missing = F.array_repeat(F.lit(0.0), len(domains) - model.numClasses)
    return model.transform(texts).select("doc_id", "n_tokens", F.concat(posteriors, missing).alias("posteriors"))


def mixing_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-4,
                 steps: int = 60) -> DataFrame:
    """Add ``rate`` to rows with n_tokens and posteriors: how often a document should be seen.

    Minimises the squared gaps between expected and target tokens of the domains, from a rate of 1
    and with rates of 0 at least. Steps are scaled by how much the domains overlap among documents
    with a rate above 0, so one step closes all gaps unless rates reach 0. The total of the corpus
    stays. Targets are weights and need not add up to 1; a domain without tokens can't be reached and
    is left out. Stops when no gap exceeds ``tolerance`` of all tokens, or after ``steps``.
    """
    domains = range(len(targets))

    def expected(rows: DataFrame) -> tuple[list[float], np.ndarray]:
        """Expected tokens of the domains, and those that each pair of domains shares."""
        tokens = [F.col("n_tokens") * F.col("posteriors")[k] for k in domains]
        both = [F.sum(F.when(F.col("rate") > 0, tokens[k] * F.col("posteriors")[j])) for k in domains for j in domains]
        found = [x or 0.0 for x in rows.agg(*[F.sum(F.col("rate") * x) for x in tokens], *both).first()]
        return found[:len(targets)], np.reshape(found[len(targets):], (len(targets), len(targets)))

    rows = pinned(members.withColumn("rate", F.lit(1.0)))
    present, shared = expected(rows)
    reachable = sum(t for t, now in zip(targets, present, strict=True) if now > 0)
    if not reachable:
        return rows
    total, now = sum(present), present
    wanted = [total * t / reachable if x > 0 else 0.0 for t, x in zip(targets, present, strict=True)]
    for step in range(1, steps + 1):
        gaps = [x - y for x, y in zip(now, wanted, strict=True)]
        if max(map(abs, gaps)) <= tolerance * total:
            break
        scaled = np.linalg.lstsq(shared, np.array(gaps), rcond=1e-9)[0]
        change = reduce(lambda a, b: a + b, (F.col("posteriors")[k] * float(scaled[k]) for k in domains))
        rows = rows.withColumn("rate", F.greatest(F.col("rate") - change, F.lit(0.0)))
        if step % 10 == 0:
            rows = pinned(rows)
        now, shared = expected(rows)
    return rows


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rates that bring ``docs`` (doc_id, text) to the target weights of the labelled domains.

    Returns one row per row of ``docs``: doc_id, n_tokens, posteriors (an array in the order of
    ``targets``) and rate. Null and empty texts have no tokens and don't weigh on the totals.
    Columns of ``docs`` besides doc_id and text are ignored.
    """
    members = domain_posteriors(docs.select("doc_id", "text"), labelled, list(targets))
    return mixing_rates(members, list(targets.values()))
