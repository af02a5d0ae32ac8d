"""Text scoring with a hierarchical Pitman-Yor language model of word pairs.

Every context has a restaurant whose customers are the words seen after it. A word's customers
sit at tables, and each table sends one customer to the parent restaurant, which all contexts
share; its own tables draw from a uniform distribution over the vocabulary and one unknown word.
Contexts are the previous words, told apart by 16 bits of their hash, so their totals stay small.

Words are dealt to buckets by hash. All that a word's restaurants need is in its bucket, except
for totals over the vocabulary. These are counted over all buckets before every sweep of seating.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import pinned
from marquee.llm.text_arrays import slices, split_words

CONTEXTS = 1 << 16
END = np.uint64(0xE4D0F7E875)
CHUNK_BYTES = 12 << 20
DISCOUNT, STRENGTH = (0.8, 0.8), (1.0, 1.0)


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _open(value: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value), kind)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context and row of every word and every end."""
    words = split_words(part.column("text"))
    rows = np.arange(part.num_rows)
    place = np.arange(len(words.hash)) + words.text_of
    token = np.full(len(words.hash) + part.num_rows, END)
    token[place] = words.hash
    row = np.repeat(rows, words.count + 1)
    context = np.zeros(len(token), np.uint16)
    context[1:] = (token[:-1] >> np.uint64(48)).astype(np.uint16)
    context[words.first[:-1] + rows] = 0
    return token, context, row


def _pack(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of a stretch of rows by bucket; bucket -1 holds the rows themselves."""
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        for stretch in slices(batch, size=CHUNK_BYTES):
            found, base = [], 0
            for part in slices(stretch):
                token, context, row = _tokens(part)
                found.append((token, context, (row + base).astype(np.uint32)))
                base += part.num_rows
            token, context, row = (np.concatenate(x) for x in zip(*found, strict=True))
            row = row * np.uint32(2) + stretch.column("train").to_numpy(zero_copy_only=False)[row]
            size = np.bincount(row >> 1, minlength=base)
            order = np.argsort(token)
            token, context, row = token[order], context[order], row[order].astype(np.uint32)
            start = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            bucket = ((token[start] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            count = np.diff(np.append(start, len(token)))
            rows = [(-1, _squeeze(stretch.column("doc_id").fill_null(0).to_numpy()), _squeeze(size.astype(np.int64)),
                     _squeeze(stretch.column("doc_id").is_null().to_numpy(zero_copy_only=False)), b"")]
            edge = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(start))
            for low, high in zip(edge[:-1], edge[1:], strict=True):
                at = slice(start[low], start[high] if high < len(start) else None)
                rows.append((int(bucket[low]), _squeeze(token[start[low:high]]),
                             _squeeze(count[low:high].astype(np.uint32)), _squeeze(context[at]), _squeeze(row[at])))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task << 24) + number] * len(rows)), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.binary()) for c in columns[1:])], ["chunk", "bucket", "words", "counts", "contexts", "rows"])
            number += 1


def _seat(customers: np.ndarray, chance: np.ndarray, level: int, random: np.random.Generator) -> np.ndarray:
    """Tables that each word's customers take when they are seated anew, in order of arrival.

    ``chance`` is the weight of a new table: the restaurant's share for new tables times the
    parent's probability of the word. Late customers are seated in groups of a sixteenth.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    active = np.flatnonzero(customers > 1)
    while len(active):
        group = np.minimum(np.maximum(seated[active] // 16, 1), customers[active] - seated[active])
        share = chance[active] / (chance[active] + seated[active] - DISCOUNT[level] * tables[active])
        tables[active] += random.binomial(group, np.clip(share, 0, 1))
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


def _each_bucket(batches: Iterator[pa.RecordBatch],
                 run: Callable[[pa.Table], pa.Table]) -> Iterator[pa.RecordBatch]:
    """Apply ``run`` to the rows of each bucket; these follow each other in one partition."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if stop == start:
                continue
            if held and held[0].column("bucket")[0].as_py() != bucket[start]:
                yield from run(pa.Table.from_batches(held)).to_batches()
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield from run(pa.Table.from_batches(held)).to_batches()


def _seatings(word: np.ndarray, context: np.ndarray, customers: np.ndarray, seed: int,
              totals: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Seat a bucket's customers once for each entry of ``totals``; the same input is seated alike.

    An entry holds the tables of each context before that sweep, and last those of the parent, over
    all buckets. Returns tables by pair, and by word the customers sent to the parent and its tables.
    """
    random, found = np.random.default_rng(seed), []
    kinds = int(word.max(initial=0)) + 1
    uniform = 1 / (totals[0][-1] + 1) if totals else 0
    above = np.full(kinds, uniform)
    for known in totals:
        fresh = (STRENGTH[0] + DISCOUNT[0] * known[-1]) * uniform
        if found:
            above = (found[-1][1] - DISCOUNT[0] * found[-1][2] + fresh) / (STRENGTH[0] + known[:-1].sum())
        new = STRENGTH[1] + DISCOUNT[1] * known[:-1]
        tables = _seat(customers, new[context] * above[word], 1, random)
        sent = np.bincount(word, tables, kinds).astype(np.int64)
        found.append((tables, sent, _seat(sent, np.full(kinds, fresh), 0, random)))
    return found


class _Bucket:
    """Words of one bucket, their pairs with contexts, and how often training texts have them."""

    def __init__(self, table: pa.Table) -> None:
        self.number = table.column("bucket")[0].as_py()
        rows = sorted(table.select(["chunk", "words", "counts", "contexts", "rows"]).to_pylist(), key=lambda r: r["chunk"])
        words = [_open(r["words"], np.uint64) for r in rows]
        kinds, word = np.unique(np.concatenate(words), return_inverse=True)
        word = np.repeat(word.astype(np.uint32), np.concatenate([_open(r["counts"], np.uint32) for r in rows]))
        row = [_open(r["rows"], np.uint32) for r in rows]
        self.chunks, self.sizes = [r["chunk"] for r in rows], [len(x) for x in row]
        row = np.concatenate(row)
        self.row, train = row >> 1, (row & 1).astype(bool)
        pair = word.astype(np.int64) * CONTEXTS + np.concatenate([_open(r["contexts"], np.uint16) for r in rows])
        del rows
        pairs, self.pair = np.unique(pair, return_inverse=True)
        del pair
        self.pair = self.pair.astype(np.uint32)
        self.word, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        self.customers = np.bincount(self.pair[train], minlength=len(pairs))
        self.count = np.bincount(word[train], minlength=len(kinds))


def score_texts(docs: DataFrame, samples: int = 2, sweeps: int = 2, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text, train) with a model of those where train is true.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. Tokens are lower-cased
    words and one end per text. n_known counts those that occur in training texts, train_tokens
    all tokens of these. base_score is the log10 probability of the text with 0.1 added to every
    word's count. score is that of the Pitman-Yor model, with probabilities averaged over
    ``samples`` seatings after ``sweeps`` others. Null texts count as empty and null train as
    false. Repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce("train", F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    packed = pinned(texts.mapInArrow(
        lambda batches: _pack(buckets, batches),
        "chunk long, bucket int, words binary, counts binary, contexts binary, rows binary")
        .repartition("bucket").sortWithinPartitions("bucket"))
    dealt = packed.where(F.col("bucket") >= 0)

    def pairs(table: pa.Table) -> pa.Table:
        bucket = _Bucket(table)
        known = bucket.customers > 0
        return pa.table({"bucket": pa.array([bucket.number], pa.int32())} | {
            name: pa.array([_squeeze(x[known].astype(kind))], pa.binary()) for name, x, kind in (
                ("words", bucket.word, np.uint32), ("contexts", bucket.context, np.uint16), ("customers", bucket.customers, np.int64))})

    # What seating needs of a bucket: its pairs of context and word in training texts.
    trained = pinned(dealt.mapInArrow(lambda batches: _each_bucket(batches, pairs),
                                      "bucket int, words binary, contexts binary, customers binary"))

    def over_buckets(count: Callable[..., tuple[np.ndarray, int]]) -> np.ndarray:
        """Sums by context, and one more number, of what ``count`` finds in each bucket."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(CONTEXTS + 1, np.int64)
            for row in (row for batch in batches for row in batch.to_pylist()):
                context = _open(row["contexts"], np.uint16)
                number, last = count(_open(row["words"], np.uint32), context, _open(row["customers"], np.int64), row["bucket"])
                found += np.append(np.bincount(context, number, CONTEXTS), last).astype(np.int64)
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["context", "n"])

        sums = trained.mapInArrow(add, "context long, n long").groupBy("context").agg(F.sum("n").alias("n")).toPandas()
        found = np.zeros(CONTEXTS + 1, np.int64)
        found[sums["context"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
        return found

    def seated(before: Broadcast) -> Callable[..., tuple[np.ndarray, int]]:
        def count(word: np.ndarray, context: np.ndarray, customers: np.ndarray, number: int) -> tuple[np.ndarray, int]:
            tables, _, top = _seatings(word, context, customers, number, before.value)[-1]
            return tables, top.sum()
        return count

    share = docs.sparkSession.sparkContext.broadcast
    guests = over_buckets(lambda word, context, customers, number: (customers, 0))[:-1]
    # At first every word has one table in each of its contexts, and one in the parent.
    steps = [over_buckets(lambda word, context, customers, number: (np.minimum(customers, 1), len(np.unique(word))))]
    n, v = int(guests.sum()), int(steps[0][-1])
    for _ in range(sweeps + samples):
        steps.append(over_buckets(seated(share(steps))))
    shared = share((guests, steps))

    def scores(table: pa.Table) -> pa.Table:
        bucket, (guests, steps) = _Bucket(table), shared.value
        chance, known = np.zeros(len(bucket.word)), bucket.customers > 0
        seatings = _seatings(bucket.word[known], bucket.context[known], bucket.customers[known], bucket.number, steps[:-1])
        for (seats, *parent), after in zip(seatings[sweeps:], steps[sweeps + 1:], strict=True):
            tables = np.zeros(len(bucket.word))
            tables[known] = seats
            sent, top = (np.append(x, np.zeros(len(bucket.count) - len(x))) for x in parent)
            above = (sent - DISCOUNT[0] * top + (STRENGTH[0] + DISCOUNT[0] * after[-1]) / (v + 1)) / (STRENGTH[0] + after[:-1].sum())
            new = STRENGTH[1] + DISCOUNT[1] * after[:-1][bucket.context]
            chance += (bucket.customers - DISCOUNT[1] * tables + new * above[bucket.word]) / (STRENGTH[1] + guests[bucket.context])
        model = np.log10(chance / samples)[bucket.pair]
        count = bucket.count[bucket.word]
        base = np.log10((count + 0.1) / (n + 0.1 * (v + 1)))[bucket.pair]
        seen = (count > 0)[bucket.pair]
        rows, start = [], 0
        for chunk, length in zip(bucket.chunks, bucket.sizes, strict=True):
            own = slice(start, start + length)
            row, place = np.unique(bucket.row[own], return_inverse=True)
            rows.append((chunk, _squeeze(row), *(_squeeze(np.bincount(place, x[own])) for x in (seen, base, model))))
            start += length
        columns = zip(*rows, strict=True)
        return pa.table([pa.array(next(columns), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], parts)

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["model"] is None)
        ids, count, null = _open(head["rows"], np.int64), _open(head["seen"], np.int64), _open(head["base"], bool)
        sums = np.zeros((3, len(ids)))
        for r in rows:
            if r["model"] is not None:
                sums[:, _open(r["rows"], np.uint32)] += [_open(r[name], np.float64) for name in parts[2:]]
        return pa.table({"doc_id": pa.array(ids, mask=null), "n_tokens": count, "n_known": sums[0].astype(np.int64),
                         "train_tokens": np.full(len(ids), n), "base_score": sums[1], "score": sums[2]})

    parts = ["chunk", "rows", "seen", "base", "model"]
    scored = dealt.mapInArrow(lambda batches: _each_bucket(batches, scores), "chunk long, rows binary, seen binary, base binary, model binary")
    heads = packed.where(F.col("bucket") == -1).select(
        "chunk", F.col("words").alias("rows"), F.col("counts").alias("seen"), F.col("contexts").alias("base"),
        F.lit(None).cast("binary").alias("model"))
    return scored.unionByName(heads).groupBy("chunk").applyInArrow(
        gather, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
