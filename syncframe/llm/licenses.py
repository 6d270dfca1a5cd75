"""Licence texts and notices in documents, looked up by canonical digest in DataFrame operations only."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.license_texts import LICENSES
from syncframe.llm.storage import read_table

# Spellings that licence texts use for the same word.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("non-commercial", "noncommercial"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("https://", "http://"),
    ("©", "(c)"),
)

# Copyright lines, and titles that short licences have in some files only.
_COPYRIGHT = r"(?:copyright (?:\(c\)|[0-9\[{]|notice:)|\(c\) ?(?:copyright|[0-9])|all rights reserved)[^\n]*"
_TITLE = r"(?:the )?(?:mit|isc|(?:clause |new |modified |simplified )?bsd[^\n]{0,40}?) license(?: \([^)\n]*\))?[^\p{L}\n]*"
DROPPED_LINE = rf"(?m)^[^\p{{L}}\n(]*(?:{_COPYRIGHT}|{_TITLE})$"


def find_licenses(documents: DataFrame, known: Sequence[tuple[str, str]] = LICENSES) -> DataFrame:
    """Where documents hold a known licence: doc_id, license, line_no, digest.

    A document's whole text, and each of its lines on its own, is brought to a
    canonical form and its digest joined with those of the ``known`` texts. The
    form ignores case, punctuation, white space, copyright lines, titles of
    short licences and equivalent spellings. ``line_no`` counts from 0 and is null when the whole
    text, of several lines, is the licence. Documents without the longest word
    of any known text can't match and are passed over.

    Null and blank texts match nothing. Repeated rows give one result each.
    Rows without a doc_id are reported with a null id. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = spark.createDataFrame([(name, text) for name, text in known], "license string, known_text string")
    digests = texts.select("license", _digest(F.col("known_text")).alias("digest")).distinct()
    spelled = _common_spelling(F.col("text"))
    documents = documents.where(spelled.rlike("|".join(sorted(_telling_words(known)))))
    lines = F.split("text", "\n", -1)
    parts = documents.where("text is not null").select("doc_id", F.posexplode(lines).alias("line_no", "part"))
    whole = documents.where("instr(text, '\n') > 0").select("doc_id", F.lit(None).cast("int").alias("line_no"), F.col("text").alias("part"))
    # The known texts come from the caller's list, not from the data, so broadcasting them is safe at any scale.
    return (
        parts.union(whole)
        .select("doc_id", "line_no", _digest(F.col("part")).alias("digest"))
        .join(F.broadcast(digests), "digest")
        .select("doc_id", "license", F.col("line_no").cast("bigint").alias("line_no"), "digest")
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in the whole ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))


def _telling_words(known: Sequence[tuple[str, str]]) -> set[str]:
    """The longest word of each known text, left to right in its common spelling."""
    longest = set()
    for _, text in known:
        text = text.lower()
        for spelling, common in EQUIVALENT_SPELLINGS:
            text = text.replace(spelling, common)
        longest.add(max(re.findall(r"[a-z0-9]+", text), key=len, default=""))
    return longest


def _common_spelling(text: F.Column) -> F.Column:
    text = F.lower(text)
    for spelling, common in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return text


def _digest(text: F.Column) -> F.Column:
    canonical = F.regexp_replace(_common_spelling(text), DROPPED_LINE, "")
    canonical = F.trim(F.regexp_replace(canonical, r"[\s\p{Punct}]+", " "))
    return F.sha2(F.when(canonical != "", canonical), 256)
