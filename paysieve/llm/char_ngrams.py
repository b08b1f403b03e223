"""Hashed character n-grams as sparse matrices, for the classifiers that score text in NumPy."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from paysieve.llm.expressions import text_bytes

# Bounds intermediate arrays so that they fit in the CPU cache regardless of text length.
_CHARS_PER_BATCH = 1 << 16
# 2**32 divided by the golden ratio: the Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseCounts:
    """Feature counts for `height` texts, as a sparse matrix in sorted coordinate (COO) format."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored entry."""
        return np.bincount(self.rows, values, self.height)


@dataclass(frozen=True)
class CharNgrams:
    """Character n-grams of the given `orders`, hashed to `2 ** bits` features.

    Each text is lowercased and padded with a space on both sides. Control characters are treated
    as spaces.
    """

    orders: tuple[int, ...]
    bits: int

    @property
    def width(self) -> int:
        return 1 << self.bits

    def matrices(self, texts: Iterable[str]) -> Iterator[SparseCounts]:
        """Yield one count matrix per batch of texts, in input order. No text spans two matrices."""
        batch, batch_chars = [], 0
        for text in texts:
            padded = f" {text.lower()} "
            if batch and (
                batch_chars + len(padded) > _CHARS_PER_BATCH
                or len(batch) >> (32 - self.bits)
            ):
                yield self._matrix(batch)
                batch, batch_chars = [], 0
            batch.append(padded)
            batch_chars += len(padded)
        if batch:
            yield self._matrix(batch)

    def _matrix(self, texts: list[str]) -> SparseCounts:
        if len(texts[0]) <= _CHARS_PER_BATCH:
            flat_indices, counts = np.unique(self._cells(texts), return_counts=True)
        else:
            totals = np.zeros(self.width, np.int64)
            for start in range(0, len(texts[0]), _CHARS_PER_BATCH):
                chunk = texts[0][
                    start : start + _CHARS_PER_BATCH + max(self.orders) - 1
                ]
                np.add.at(totals, self._cells([chunk]), 1)
            flat_indices = np.flatnonzero(totals)
            counts = totals[flat_indices]
        flat_indices = flat_indices.astype(np.intp)
        return SparseCounts(
            len(texts),
            flat_indices >> self.bits,
            flat_indices & (self.width - 1),
            counts,
        )

    def _cells(self, texts: list[str]) -> np.ndarray:
        """Return a flat (row, feature) index for each n-gram starting within `_CHARS_PER_BATCH`."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).clip(
            min=ord(" ")
        )
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bits, list(map(len, texts))
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        flat_indices = []
        for order in range(1, max(self.orders) + 1):
            prefix_hashes = hashes[:-1]
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + code_points[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in self.orders:
                start_rows = row_offsets[: len(hashes)]
                end_rows = row_offsets[order - 1 :]
                ngram_indices = start_rows | (hashes >> (32 - self.bits))
                flat_indices.append(
                    ngram_indices[start_rows == end_rows][:_CHARS_PER_BATCH]
                )
        return np.concatenate(flat_indices)


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode UTF-8 texts. Invalid bytes become replacement characters."""
    return (text.as_py().decode(errors="replace") for text in texts)


def compute_partial_counts(
    docs_df: DataFrame, label: Column, ngrams: CharNgrams, once_per_text: bool = False
) -> DataFrame:
    """Return partial n-gram counts (`label`, `feature`, `count`) that sum to the corpus totals.

    Each task pre-aggregates its partition and emits at most one row per label and feature.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(ngrams.width, np.int64))
        for batch in batches:
            for label_id in pc.unique(batch["label"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label_id))
                for matrix in ngrams.matrices(decode_texts(texts)):
                    increments = 1 if once_per_text else matrix.counts
                    np.add.at(counts_by_label[label_id], matrix.features, increments)
        for label_id, counts in counts_by_label.items():
            nonzero_features = np.flatnonzero(counts)
            labels = np.full(len(nonzero_features), label_id)
            table = pa.table(
                {
                    "label": labels,
                    "feature": nonzero_features,
                    "count": counts[nonzero_features],
                }
            )
            yield from table.to_batches(max_chunksize=_CHARS_PER_BATCH)

    labelled_df = docs_df.select(label.alias("label"), text_bytes().alias("text"))
    return labelled_df.mapInArrow(
        count_partition, "label bigint, feature bigint, count bigint"
    )
