"""Allow and block rules for web addresses, by a sort-merge range join over reversed host names."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.storage import read_table

# Host, start of the path, and verdict. A longer rule overrides the shorter ones it lies within.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Keys drawn for each range of the sweep. They only decide where ranges are cut, not what is found.
KEYS_PER_RANGE = 30

# Sorts after every key that starts with the text before it.
_LAST = "\U0010ffff"
_SWEPT = "page_id bigint, host string, path string, rule string, verdict string"


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains where the path of the page starts with the rule's. The longest
    fitting rule decides (of equally long ones, that of the longer host); without
    one, ``rule`` is null and the verdict ``otherwise``.

    With its labels reversed, a host and its subdomains lie in one interval of the
    sorted keys, and intervals are nested or apart. Pages are cut into ranges of
    about equal size, each rule goes to every range that its interval touches, and
    one sweep over a range keeps the open intervals on a stack. A host of very many
    pages is cut as well, since a page's own hash ends its key.

    A null url, or one without ``://``, has an empty host and path and fits no
    rule. Repeated pages each get a row. Rules with a null are ignored; of rules
    that differ only in their verdict, the last in alphabetical order holds. Other columns are
    ignored; an empty table of pages gives no rows.
    """
    urls = _parsed(pages)
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(urls.select("key"), ranges)
    rules = rules.dropna(subset=["host", "path", "verdict"]).where("host <> ''").select(_lower_ascii("host").alias("host"), "path", "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", _reversed_host("host"))
    located = "page_id bigint, host string, path string, verdict string, key string, first int, last int"
    both = rules.select(F.lit(None).cast("bigint").alias("page_id"), "host", "path", "verdict", "key").union(
        urls.select("page_id", "host", "path", F.lit(None).cast("string"), "key")
    )
    events = both.mapInArrow(lambda batches: _located(batches, cuts), located)
    return (
        events.withColumn("range", F.explode(F.sequence("first", "last")))
        .drop("first", "last")
        .repartitionById(len(cuts) + 1, "range")
        .sortWithinPartitions("range", "key")
        .mapInArrow(lambda batches: _swept(batches, otherwise), _SWEPT)
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``pages`` table, judged by ``SITE_RULES``."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(SITE_RULES, "host string, path string, verdict string"))


def _lower_ascii(column: str | Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_host(host: str) -> Column:
    """``www.example.com`` as ``com.example.www.``: all keys of its subdomains start with it."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


def _parsed(pages: DataFrame) -> DataFrame:
    """(page_id, host, path, key) of every page."""
    after = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce(F.get(F.split("url", "://", 2), F.lit(1)), F.lit("")).alias("rest"))
    hosts = after.withColumn("as_written", F.regexp_extract("rest", "^[^/?#]*", 0))
    path = F.regexp_extract(F.substring("rest", F.char_length("as_written") + 1, F.char_length("rest")), "^[^?#]*", 0)
    found = hosts.select("page_id", _lower_ascii("as_written").alias("host"), path.alias("path"))
    return found.withColumn("key", F.concat(_reversed_host("host"), F.lit(" "), F.hex(F.xxhash64("page_id", "path"))))


def _cuts(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut all pages into about ``ranges`` parts of equal size, from a sample."""
    share = min(1.0, KEYS_PER_RANGE * ranges / max(1, keys.count()))
    drawn = sorted(row["key"] for row in keys.sample(share, seed=5).collect())
    return sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []


def _located(batches: Iterator[pa.RecordBatch], cuts: list[str]) -> Iterator[pa.RecordBatch]:
    """Add the first and last range that a page (one) or a rule (perhaps many) belongs to."""
    for batch in batches:
        keys, verdicts = batch.column("key").to_pylist(), batch.column("verdict").to_pylist()
        first = [bisect_right(cuts, key) for key in keys]
        last = [a if verdict is None else bisect_right(cuts, key + _LAST) for key, verdict, a in zip(keys, verdicts, first)]
        yield pa.record_batch([*batch.columns, pa.array(first, pa.int32()), pa.array(last, pa.int32())], [*batch.schema.names, "first", "last"])


class _Open:
    """The rules of one host whose interval the sweep is in, by path."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if path[:n] in self.verdicts), None)


def _decided(stack: list[_Open], path: str, otherwise: str) -> tuple[str | None, str]:
    best, verdict = None, otherwise
    for rules in reversed(stack):
        start = rules.longest(path)
        if start is not None and (best is None or len(rules.host) + len(start) > len(best)):
            best, verdict = rules.host + start, rules.verdicts[start]
    return best, verdict


def _swept(batches: Iterator[pa.RecordBatch], otherwise: str) -> Iterator[pa.RecordBatch]:
    """Judge pages in the order of their keys; a rule comes before all pages it can fit."""
    stack: list[_Open] = []
    current = None
    for batch in batches:
        out = []
        for page_id, host, path, verdict, key, place in zip(*(batch.column(name).to_pylist() for name in ("page_id", "host", "path", "verdict", "key", "range"))):
            if place != current:
                stack, current = [], place
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                out.append((page_id, host, path, *_decided(stack, path, otherwise)))
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_Open(key, host))
                stack[-1].add(path, verdict)
        columns = zip(*out) if out else [[]] * 5
        types = [pa.int64(), *[pa.string()] * 4]
        yield pa.record_batch([pa.array(list(column), kind) for column, kind in zip(columns, types)], ["page_id", "host", "path", "rule", "verdict"])
