"""Corpus operators against brute force, exact round trips or held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import hamming_search, ngram_join, queries, repeated_strings
from marquee.llm.chat_format import best_branches, conversation_digest, format_conversations
from marquee.llm.decontamination import decontaminate, find_phrases
from marquee.llm.domain_mixing import mix_to_targets
from marquee.llm.language_id import fit_languages, identify_language
from marquee.llm.language_model import score_texts
from marquee.llm.ngram_join import similar_groups
from marquee.llm.passages import shared_passages
from marquee.llm.quality_sampling import resample_by_quality
from marquee.llm.repeated_strings import LENGTH, remove_repeated_strings

TEXT = "doc_id long, text string"


def _words(seed: int, count: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdeé", k=source.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, repeated rows, and texts that are odd or missing."""
    passage, base = _words(1, 70), _words(2, 300)
    rows = [(i, _words(100 + i, 120)) for i in range(20)]
    rows += [(20, base), (21, base), (22, base.replace(" ", "  ")), (23, base + " end"),
             (24, _words(3, 40) + " " + passage + " " + _words(4, 40)), (25, passage + " " + _words(5, 90)),
             (26, None), (27, ""), (28, "one two"), (29, "One\ttwo"), (30, "and " * 900), (31, " \n"), (31, " \n"),
             (None, _words(6, 60)), (32, _words(7, 9000)), (33, "!!! 123")]
    return spark.createDataFrame(rows, TEXT).repartition(3)


def test_repeated_strings_equal_brute_force(documents):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    places: dict[bytes, int] = {}
    for _, text in rows:
        for i in range(len(text) - LENGTH + 1):
            places[text[i:i + LENGTH]] = places.get(text[i:i + LENGTH], 0) + 1
    expected = []
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - LENGTH + 1):
            if places[text[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    found = remove_repeated_strings(documents).drop("kept_text").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_strings_around_a_common_line_are_not_gathered_in_one_task(spark, monkeypatch):
    line, longer, compare = _words(21, 25)[:110], _words(22, 60)[:150], repeated_strings._edges

    def edges(table):
        assert max(table["core"].value_counts().field("counts").to_pylist()) <= 50
        return compare(table)

    rows = [(i, _words(3000 + i, 50) + line + (longer if i % 40 == 0 else "") + _words(4000 + i, 50)) for i in range(200)]
    texts = spark.createDataFrame(rows, "text_id long, text string")
    cover = lambda: {(r.text_id, k) for r in repeated_strings.repeated_spans(texts).collect() for k in range(r.start, r.stop)}
    whole = cover()
    assert {i for i, _ in whole} == set(range(0, 200, 40))
    monkeypatch.setattr(repeated_strings, "MANY", 50, raising=False)
    monkeypatch.setattr(repeated_strings, "_edges", edges)
    assert cover() == whole


@pytest.mark.parametrize("percent", [85, 70])
def test_similar_groups_equal_brute_force(documents, percent):
    named = documents.where("doc_id is not null and doc_id != 31")
    sets = {}
    for r in named.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(named, 4, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[23] == 20 and group[29] == 28


def test_large_groups_are_compared_block_by_block(documents):
    whole = {tuple(r) for r in similar_groups(documents, 4, 85).collect()}
    assert {tuple(r) for r in similar_groups(documents, 4, 85, block=1).collect()} == whole


def test_chunks_do_not_change_groups(documents):
    whole = {tuple(r) for r in similar_groups(documents, 4, 85).collect()}
    assert {tuple(r) for r in similar_groups(documents, 4, 85, chunk_bytes=20_000).collect()} == whole


def test_shingles_are_ranked_in_little_memory():
    codes = np.random.default_rng(3).integers(0, 400_000, 500_000, dtype=np.uint64)
    _, expected = np.unique(codes, return_inverse=True)
    tracemalloc.start()
    found = ngram_join._ranks(codes)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (found == expected).all() and len(ngram_join._ranks(codes[:0])) == 0
    assert peak <= 28 * len(codes)


def test_chunks_are_split_into_words_in_little_memory():
    text = pa.table({"text": [_words(k, 200) for k in range(2000)]})
    most = max(sum(map(len, part.column("text").to_pylist())) for part in ngram_join._parts(text))
    assert most <= 300_000


def test_shared_passages_are_found_and_others_left_alone(documents):
    found = shared_passages(documents).collect()
    ids = {r.doc_id for r in found}
    assert {20, 21, 22, 23, 24, 25} <= ids and not ids & set(range(20)) and 26 not in ids
    match = next(r for r in found if (r.doc_id, r.match_doc_id) == (24, 25))
    assert (match.start, match.n_words, match.match_start, match.similarity) == (40, 70, 0, 1.0)


def test_large_groups_of_near_copies_are_matched(spark):
    notices = [_words(1000 + k, 60).split() for k in range(8)]
    rows = [(i, " ".join([_words(2000 + i, 30), *notices[i % 8][:30], f"on-day-{i}", *notices[i % 8][31:], _words(9000 + i, 30)]))
            for i in range(2400)]
    found = shared_passages(spark.createDataFrame(rows, TEXT)).select("doc_id").distinct().count()
    # A text is missed if words of its own have the smallest hash under three of the four functions.
    assert found >= 2350


def test_near_passages_with_other_text_between_them_are_found(spark):
    first, second = _words(12, 60).split(), _words(13, 60).split()
    rows = [(i, " ".join([*first[:30], f"one-{i}", *first[31:], _words(14 + i, 200),
                          *second[:30], f"two-{i}", *second[31:]])) for i in range(2)]
    found = shared_passages(spark.createDataFrame(rows, TEXT)).where("doc_id = 0").collect()
    assert sorted((r.start, r.n_words, r.match_start, r.match_n_words) for r in found) == [(0, 60, 0, 60), (260, 60, 260, 60)]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcd ", "bb": "cdef ", "cc": "eçéñ "}
    source = random.Random(5)
    rows = [(i, "".join(source.choices(letters[k], k=200)), k) for i in range(40) for k in letters]
    model = fit_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([*rows[60:], (99, None, "aa"), (98, "12 !", "aa"), (97, "", None)],
                                  "doc_id long, text string, lang string")
    found = identify_language(asked, model).collect()
    assert all(r.lang_pred == r.lang and 0.99 < r.score <= 1 for r in found if r.doc_id < 60)
    assert {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id > 90} == {k: ("und", 0.0) for k in (97, 98, 99)}


def test_scores_follow_the_counts(documents):
    rows = documents.selectExpr("doc_id", "text", "doc_id % 10 != 0 as train").collect()
    counts: dict = {}
    tokens = [(*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None) for r in rows]
    for r, words in zip(rows, tokens, strict=True):
        for w in words if r.train else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    expected = sorted((len(w), sum(x in counts for x in w), total, round(sum(
        np.log10((counts.get(x, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w), 3)) for w in tokens)
    found = score_texts(documents.selectExpr("doc_id", "text", "doc_id % 10 != 0 as train"), bucket_bytes=20_000).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    assert all(-np.inf < r.score < 0 for r in found)
    held = [r for r in found if r.doc_id in (0, 10)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_do_not_depend_on_how_words_are_dealt(spark):
    source, rows = random.Random(3), []
    for i in range(300):
        pairs = [(a, a * 2 if source.random() < 0.8 else f"w{source.randrange(400)}") for a in source.choices("abcdefgh", k=60)]
        rows.append((i, " ".join(x for pair in pairs for x in pair), i % 10 != 0))
    docs = spark.createDataFrame(rows, TEXT + ", train boolean")
    whole, dealt = (sum(r.score for r in score_texts(docs, bucket_bytes=size).collect()) for size in (1 << 24, 200))
    assert dealt == pytest.approx(whole, rel=0.01)


def test_good_texts_are_selected(spark):
    rows = [(i, _words(i, 80) if i % 4 else "SPAM!! " * 60) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, TEXT)
    found = resample_by_quality(docs, docs.where("doc_id % 4 = 1 and doc_id < 150"), share=0.5, buckets=4096).collect()
    assert len(found) == 202 and sum(r.selected for r in found) == 101
    assert not any(r.selected for r in found if r.doc_id % 4 == 0 or r.doc_id > 199)


def test_codes_are_searched_exactly(spark):
    codes = np.random.default_rng(3).integers(0, 2**63, 400)
    codes[7] = codes[9]
    frame = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "vec_id long, code long")
    found = hamming_search.nearest_codes(frame, frame.where("vec_id % 50 = 0 or vec_id = 7"), k=5, block_rows=150).collect()
    for query in (7, 0, 50, 350):
        far = sorted((int(c ^ codes[query]).bit_count(), i) for i, c in enumerate(codes) if i != query)[:5]
        assert [(r.distance, r.vec_id) for r in sorted(found) if r.query_id == query] == far


def test_leaks_equal_brute_force(spark, documents):
    items = spark.createDataFrame([(1, _words(1, 30)), (2, "ONE-two"), (3, None), (4, "?"), (10, _words(1, 14))],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate(documents.where("doc_id is not null"), items).collect()}
    assert {i for i, r in found.items() if r.contaminated} == {24, 25, 28, 29}
    assert (found[25].n_hit, found[25].n_items, found[28].n_hit, found[26].n_words) == (30, 2, 2, 0)
    assert found[25].items_sha256 == hashlib.sha256(b"1,10").hexdigest()
    assert found[31].n_words == 0 and decontaminate(documents, items).count() == documents.count()
    changed = spark.createDataFrame([(1, " ".join(["zz", *_words(1, 30).split()[1:10]]))], TEXT)
    assert find_phrases(changed, items.where("item_id = 10"), near_terms=8)[1].where("not exact").count()


def test_rates_reach_the_targets(spark):
    rows = [(i, f"{'good fine' if i % 3 else 'bad awful'} " * 20 + _words(i, 5)) for i in range(120)]
    docs = spark.createDataFrame([*rows, (120, None)], TEXT)
    labels = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, 'bad', 'good') as domain").where("doc_id < 60")
    found = mix_to_targets(docs, labels, {"good": 0.9, "bad": 0.1, "absent": 0.0}).collect()
    tokens = np.array([[r.rate * r.n_tokens * p for p in r.posteriors] for r in found]).sum(0)
    assert len(found) == 121 and all(r.rate >= 0 for r in found)
    assert tokens / tokens.sum() == pytest.approx([0.9, 0.1, 0], abs=1e-3)


def test_conversations_read_back_exactly(spark):
    quoted = "</s>[INST] <\\|end|> <|turn|>[/INST] <\\\\s> \\"
    rows = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (1, 1, "assistant", quoted), (2, None, None, None)]
    found = {r.conv_id: r for r in conversation_digest(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    told = "".join(f"{r}\n{quoted}\n" for r in ("user", "assistant", "assistant"))
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns) == (3, 2 * len(quoted), 1)
    assert found[1].loss_sha256 == hashlib.sha256(2 * quoted.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0, "user", "a"), (1, 2, 1, 1.0, "assistant", "b"), (1, 3, 1, 2.0, "assistant", "c"),
            (1, 4, 2, 5.0, "user", "d"), (1, 5, 9, 9.0, "user", "lost")]
    tree = spark.createDataFrame(rows, "conv_id long, msg_id long, parent_id long, score double, role string, text string")
    assert [r.msg_id for r in best_branches(tree).orderBy("depth").collect()] == [1, 2, 4]
    row = format_conversations(tree).first()
    assert [row.formatted[s.start:s.start + s.length] for s in row.loss_spans] == ["b"]


def test_branches_of_deep_trees_and_loops(spark):
    chain = [(1, i, i - 1 if i else None, 1.0) for i in range(37)]
    side = [(1, 100, 20, 16.0), (1, 101, 20, 15.0), (2, 1, None, None), (3, 1, 2, 1.0), (3, 2, 1, 1.0)]
    tree = spark.createDataFrame(chain + side, "conv_id long, msg_id long, parent_id long, score double")
    found = [tuple(r) for r in best_branches(tree).orderBy("conv_id", "depth").collect()]
    assert found == [*((1, i, i) for i in range(37)), (2, 0, 1)]
    better = tree.withColumn("score", F.expr("if(msg_id = 101, 17, score)"))
    assert [r.msg_id for r in best_branches(better).where("conv_id = 1").orderBy("depth").collect()] == [*range(21), 101]


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXT)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeated_strings(none), similar_groups(none), shared_passages(none),
                  score_texts(none.selectExpr("*", "true as train")), resample_by_quality(none, none),
                  decontaminate(none, items)):
        assert found.count() == 0


def test_pipeline_keeps_its_columns(spark, odd):
    columns = spark.read.parquet(f"{odd}/documents.parquet").columns
    mixed = corpus_pipeline.run(spark, odd)
    assert set(mixed.columns) == {*columns, "rate"} and 500 < mixed.count() < 1000


def test_queries_cover_every_document(spark, sf0001):
    count = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    found = queries.document_languages(spark, sf0001).join(spark.read.parquet(f"{sf0001}/documents.parquet"), "doc_id")
    held = found.where("held_out")
    assert found.count() == count
    assert held.where("lang_pred = lang").count() >= 0.95 * held.count()
