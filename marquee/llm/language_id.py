"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``order`` bytes. A byte that a context has
seen costs the bits of its share there; otherwise the text pays for an escape and asks the next
shorter context, down to eight bits for any byte. Counts are frozen after training, so the cost
of a byte depends on the bytes before it alone, and the cost of a text is an exact sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import slices, text_bytes

UNDETERMINED = "und"


@dataclass
class GramTable:
    """Rows of costs by gram. Most lookups end in ``slot``, which holds one gram per place;
    the others search the sorted grams."""

    grams: np.ndarray
    costs: np.ndarray
    slot: np.ndarray = field(init=False)
    bits: int = field(init=False)

    def __post_init__(self) -> None:
        self.bits = max(4, int(len(self.grams)).bit_length() + 2)
        self.slot = np.zeros(1 << self.bits, np.int32)
        self.slot[self._place(self.grams)] = np.arange(len(self.grams), dtype=np.int32)

    def _place(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Row of each gram, or -1."""
        row = self.slot[self._place(grams)]
        missed = np.flatnonzero(self.grams[row] != grams)
        near = np.searchsorted(self.grams, grams[missed])
        near[near == len(self.grams)] = 0
        row[missed] = np.where(self.grams[near] == grams[missed], near, -1)
        return row


@dataclass
class LanguageModel:
    """Frozen byte costs in bits: ``seen[d]`` by context of d bytes and next byte, ``escape[d]``
    by context alone. Columns follow ``languages``."""

    languages: list[str]
    seen: list[GramTable]
    escape: list[GramTable]

    @property
    def order(self) -> int:
        return len(self.seen) - 1

    def cost(self, column: pa.Array) -> np.ndarray:
        """Bits that each text takes under each language."""
        data, at = text_bytes(column)
        count, pad = len(at) - 1, self.order
        if not len(data):
            return np.zeros((count, len(self.languages)))
        start = at[:-1] + pad * np.arange(1, count + 1)
        spread = np.zeros(len(data) + pad * (count + 1), np.uint8)
        spread[np.arange(len(data)) + np.repeat(start - at[:-1], np.diff(at))] = data
        gram = np.zeros(len(spread), np.uint64)
        for back in range(pad + 1):
            gram[back:] |= spread[:len(spread) - back].astype(np.uint64) << np.uint64(8 * back)
        bits = np.zeros((len(spread) + 1, len(self.languages)), np.float32)
        row = self.seen[pad].find(gram)
        bits[:-1] = self.seen[pad].costs[row]
        open_at = np.flatnonzero(row < 0)
        bits[open_at] = 0
        for depth in range(pad, -1, -1):
            if depth < pad:
                wanted = gram[open_at] & np.uint64((1 << 8 * (depth + 1)) - 1)
                row = self.seen[depth].find(wanted)
                known = row >= 0
                bits[open_at[known]] += self.seen[depth].costs[row[known]]
                open_at = open_at[~known]
            context = (gram[open_at] >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
            row = self.escape[depth].find(context)
            bits[open_at] += np.where(row[:, None] >= 0, self.escape[depth].costs[row], 0)
        bits[open_at] += 8
        spans = np.stack([start, start + np.diff(at)], 1).ravel()
        total = np.add.reduceat(bits, spans, axis=0, dtype=np.float64)[::2]
        total[np.diff(at) == 0] = 0
        return total


def _gram_counts(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Count, for each language, all bytes with the ``order`` bytes before them."""
    for batch in batches:
        for part in slices(batch):
            languages = part.column("lang").to_pylist()
            for lang in sorted(set(languages)):
                data, at = text_bytes(part.filter(pa.array([x == lang for x in languages]))["text"])
                place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
                gram = data.astype(np.uint64)
                for back in range(1, order + 1):
                    before = np.zeros(len(data), np.uint64)
                    before[back:] = data[:len(data) - back]
                    gram |= np.where(place >= back, before, np.uint64(0)) << np.uint64(8 * back)
                grams, counts = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                     pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def build_model(counts: pd.DataFrame, order: int) -> LanguageModel:
    """Freeze costs from columns lang, gram and n, using escapes of method C: a context's
    escape weighs as much as the number of different bytes that followed it."""
    languages = sorted(counts["lang"].unique())
    grams, row = np.unique(counts["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    table = np.zeros((len(grams), len(languages)))
    np.add.at(table, (row, np.searchsorted(languages, counts["lang"])), counts["n"])
    levels = []
    if not languages:
        return LanguageModel([], [], [])
    for depth in range(order, -1, -1):
        levels.append((grams, table))
        grams, row = np.unique(grams & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
        shorter = np.zeros((len(grams), len(languages)))
        np.add.at(shorter, row, table)
        table = shorter
    model = LanguageModel(languages, [], [])
    for depth, (grams, table) in enumerate(reversed(levels)):
        contexts, row = np.unique(grams >> np.uint64(8), return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, row, table)
        np.add.at(kinds, row, table > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            cost = -np.log2(table / (total + kinds)[row])
        if depth:
            lower = model.seen[-1]
            below = lower.costs[lower.find(grams & np.uint64((1 << 8 * depth) - 1))]
        else:
            below = np.full((len(grams), len(languages)), 8.0)
        cost = np.where(table > 0, cost, escape[row] + below)
        model.seen.append(GramTable(grams, cost.astype(np.float32)))
        model.escape.append(GramTable(contexts, escape.astype(np.float32)))
    return model


def fit_languages(labelled: DataFrame, order: int = 3, texts_per_language: int = 2000) -> LanguageModel:
    """Learn from columns text and lang. Rows without a text, a language or a letter are left out.

    The statistics come from about ``texts_per_language`` whole texts of each language, chosen by
    a hash of the text; this bounds the model. ``order`` may be 1 to 6. Without any usable row, the
    model knows no language.
    """
    usable = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()) \
        .groupBy("lang").agg(F.count("*").alias("texts"))
    chosen = usable.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts") < texts_per_language * 1_000_000)
    counts = chosen.select("text", "lang").mapInArrow(
        lambda batches: _gram_counts(batches, order), "lang string, gram long, n long")
    found = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return build_model(found, order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add to each row lang_pred, score and bits_per_byte; other columns stay.

    lang_pred is the language whose code for the whole text is shortest, the first by name among
    equals, and ``und`` with score 0 if the text is null or has no letter. score is the
    posterior of lang_pred when all languages are equally likely. bits_per_byte is the length of
    its code over that of the text. If the model knows no language, all texts are ``und`` with
    score 0. Columns of these names are replaced. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "bits_per_byte"]
    rest = [c for c in docs.columns if c not in added]
    if not model.languages:
        return docs.select(*rest, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("bits_per_byte"))
    source = docs.select(*rest, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lang_pred"))
    schema = docs.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(0.0).alias("bits_per_byte")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = shared.value
        names = np.array([*frozen.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part in slices(batch):
                bits = frozen.cost(part.column("text"))
                size = np.maximum(np.diff(text_bytes(part.column("text"))[1]), 1)
                best = bits.argmin(1)
                least = bits.min(1)
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                letters = part.column("lang_pred").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest),
                     pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                     pa.array(np.where(letters, score, 0.0)), pa.array(least / size)],
                    [*rest, *added])

    return source.mapInArrow(run, schema)
