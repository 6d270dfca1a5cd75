"""Which documents models may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With so many rows expected of each label, none is left out by chance.
ROWS_PER_LABEL = 20


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of documents that no model learns from, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sampled(share: float) -> F.Column:
    """True for a share of documents, chosen by the full range of a hash of their doc_id, so a rerun chooses the same ones."""
    return F.lit(True) if share >= 1 else F.xxhash64("doc_id") < F.lit(int(share * 2**64) - 2**63)


def balanced_sample(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows, as equal a share of each value of ``label`` as there are rows for, and at least some of each.

    A value of which no row is chosen is an error, since a model could never predict it.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & sampled(max(ROWS_PER_LABEL, rows / len(counts)) / count))
    sample = labelled.where(chosen)
    missing = counts.keys() - {r[label] for r in sample.select(label).distinct().collect()}
    if missing:
        raise ValueError(f"no training rows for {label} {sorted(missing)}")
    return sample
