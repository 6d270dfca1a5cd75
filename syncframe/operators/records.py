"""CSV records of report files, and the physical lines that a quoted field joins.

A quoted field may hold line breaks, so a record of a file can span several
lines. Only a quote that opens a field starts such a span; a quote inside
unquoted text is an ordinary character. Whether a line begins inside a quoted field depends on all
lines before it, so each line is first read both ways, from outside and from inside.
That gives every line one of four effects on the state, and effects of many
lines combine: a file is followed in blocks side by side instead of from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.csv import QUOTE
from ..session import bounded_broadcast
from .sequence import neighbor

# Line number of the header in every report file.
HEADER_LINE = 1

# Lines of a file whose effects are combined in one task.
BLOCK_LINES = 1 << 16


def _opens_inside(sep: str) -> tuple[str, str]:
    """Patterns of lines that end inside a quoted field, when read from outside and from inside one."""
    body = '[^"]*+(?:""[^"]*+)*+'
    field = f'(?:"{body}"[^{sep}]*+|[^"{sep}][^{sep}]*+|)'
    return f'^(?:{field}{sep})*+"{body}\\z', f'^{body}(?:"[^{sep}]*+{sep}(?:{field}{sep})*+"{body})?+\\z'


def join_quoted_lines(lines: DataFrame, file: str = "delivery_id", sep: str = ";") -> DataFrame:
    """Records of each ``file`` from its physical lines: (``file``, line_no, line).

    ``line_no`` is the record's first line; ``line`` joins its lines with line feeds. A
    quote that is never closed doesn't swallow the rest of its file: its line stays
    a record of its own. Files in which no quoted field spans lines pass through
    without a shuffle.
    """
    lines = lines.select(file, "line_no", "line")
    from_outside, from_inside = (F.col("line").rlike(pattern) for pattern in _opens_inside(sep))
    quoted = lines.where(F.col("line").contains(QUOTE))
    opening = bounded_broadcast(quoted.where(from_outside).select(file).distinct())
    if opening.isEmpty():
        return lines
    effects = quoted.join(opening, file, "left_semi").select(file, "line_no", from_outside.alias("from_outside"), from_inside.alias("from_inside"))
    spans = _spans(_states(effects.where("from_outside or not from_inside"), file), file)
    members = bounded_broadcast(spans.select(file, "first_line", F.explode(F.sequence("first_line", "last_line")).alias("line_no")))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (
        lines.join(members, [file, "line_no"])
        .groupBy(file, F.col("first_line").alias("line_no"))
        .agg(F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("line"))
    )
    return lines.join(members, [file, "line_no"], "left_anti").unionByName(joined)


def _flip(state: Column, times: Column) -> Column:
    """``state`` (0 or 1), changed over ``times`` times."""
    return (state + times) % 2


def _states(effects: DataFrame, file: str) -> DataFrame:
    """(``file``, line_no, block, inside): whether each line ends inside a quoted field (1) or not (0).

    An effect either sets the state, whatever it was, or changes it over. So the
    state is what the last setting effect left, changed over as often as came since.
    """
    sets = F.col("from_outside") == F.col("from_inside")
    inside_block = Window.partitionBy(file, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    earlier_blocks = Window.partitionBy(file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = effects.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    rows = rows.withColumn("changes", F.sum((~sets).cast("int")).over(inside_block))
    # What a setting effect leaves, as if taken back to the start of the block.
    rows = rows.withColumn("base", F.last(F.when(sets, _flip(F.col("from_outside").cast("int"), F.col("changes"))), ignorenulls=True).over(inside_block))
    blocks = rows.groupBy(file, "block").agg(F.max("changes").alias("block_changes"), F.max_by("base", "line_no").alias("block_base"))
    blocks = blocks.withColumn("changes_before", F.coalesce(F.sum("block_changes").over(earlier_blocks), F.lit(0)))
    carried = F.last(_flip(F.col("block_base"), F.col("changes_before")), ignorenulls=True).over(earlier_blocks)
    blocks = blocks.select(file, "block", "changes_before", F.coalesce(carried, F.lit(0)).alias("base_before"))
    base = F.coalesce(_flip(F.col("base"), F.col("changes_before")), F.col("base_before"))
    return rows.join(blocks, [file, "block"]).select(file, "line_no", "block", _flip(base, F.col("changes_before") + F.col("changes")).alias("inside"))


def _spans(states: DataFrame, file: str) -> DataFrame:
    """(``file``, first_line, last_line) of records over several lines."""
    before = neighbor(states, [file], ["line_no"], "block", ["inside"], "before")
    turns = before.where(F.col("inside") != F.coalesce("before.inside", F.lit(0))).drop("before")
    closed = neighbor(turns, [file], ["line_no"], "block", ["line_no"], "close", direction="next")
    return closed.where("inside = 1 and close is not null").select(file, F.col("line_no").alias("first_line"), F.col("close.line_no").alias("last_line"))


def header_records(records: DataFrame) -> DataFrame:
    """The header record of each delivery (one row per delivery)."""
    return records.where(F.col("line_no") == HEADER_LINE).dropDuplicates(["delivery_id"])


def data_records(records: DataFrame) -> DataFrame:
    """Data records: every record after the header that is not an empty line."""
    return records.where((F.col("line_no") > HEADER_LINE) & (F.col("text") != ""))
