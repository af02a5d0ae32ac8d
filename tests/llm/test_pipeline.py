"""The corpus pipeline on odd inputs. All texts are made up for the tests."""

import itertools

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm.domain_mixing import mixing_rates

EXTRA = ["score", "rate", "text_id", "text_key", "row", "kept_text", "lang_pred"]


def _stages(spark, docs, root, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def test_user_columns_of_any_name_keep_their_values(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in EXTRA})
    mixed = _stages(spark, docs, odd, tmp_path)
    assert set(mixed.columns) == {*docs.columns, "mix_rate"}
    kept = mixed.select("doc_id", *EXTRA).collect()
    assert len(kept) > 500
    assert all(row[name] == f"{name}{row.doc_id}" for row in kept for name in EXTRA if row.doc_id is not None)


def test_an_empty_table_passes_through(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    mixed = _stages(spark, docs, odd, tmp_path)
    assert set(mixed.columns) == {*docs.columns, "rate"} and mixed.count() == 0


def test_rates_reach_their_targets_like_a_plain_solver(spark):
    source = np.random.default_rng(2)
    posteriors = source.dirichlet([0.3, 0.3, 0.3], 400)
    tokens = source.integers(1, 500, 400)
    rows = [(int(n), [float(x) for x in p]) for n, p in zip(tokens, posteriors, strict=True)]
    members = spark.createDataFrame(rows, "n_tokens long, posteriors array<double>")
    for targets in itertools.permutations([0.90, 0.08, 0.02]):
        got = mixing_rates(members, list(targets)).collect()
        rate, n = np.array([r.rate for r in got]), np.array([r.n_tokens for r in got])
        share = (np.array([r.posteriors for r in got]) * (rate * n)[:, None]).sum(0) / n.sum()
        # slow projected descent from the same start reaches the same totals
        plain, p, want = np.ones(400), posteriors, np.array(targets) * tokens.sum()
        for _ in range(20_000):
            plain = np.maximum(plain - p @ ((plain * tokens) @ p - want) / (tokens @ p).max(), 0)
        assert (rate >= 0).all() and np.abs(share - targets).max() <= 1e-4
        assert np.abs((plain * tokens) @ p / tokens.sum() - share).max() <= 1e-3
