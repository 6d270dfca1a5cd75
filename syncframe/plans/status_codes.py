"""What numeric status codes stand for, learned from reports that give a contract both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import KEY
from .reports import ReportSet
from .stages_sql import STAGES_SQL

# Reference SQL: the status text most often given for the same contract in the same report as each code.
STATUS_CODE_MEANINGS_SQL = STAGES_SQL + r"""
, coded AS (
  SELECT delivery_id, cod_contrato, ano_contrato, regexp_extract(cod_situ, '^0*([0-9]+)$', 1) AS code FROM clean WHERE regexp_matches(cod_situ, '^[0-9]+$')
),
votes AS (
  SELECT code, upper(t.cod_situ) AS meaning, count(DISTINCT (delivery_id, cod_contrato, ano_contrato)) AS votes
  FROM coded JOIN clean t USING (delivery_id, cod_contrato, ano_contrato)
  WHERE t.cod_situ <> '' AND NOT regexp_matches(t.cod_situ, '^[0-9]+$') GROUP BY 1, 2
),
ranked AS (
  SELECT *, sum(votes) OVER (PARTITION BY code) - votes AS other_votes, row_number() OVER (PARTITION BY code ORDER BY votes DESC, meaning) AS place FROM votes
)
SELECT c.code, r.meaning, coalesce(r.votes, 0)::BIGINT AS votes, coalesce(r.other_votes, 0)::BIGINT AS other_votes, c.records
FROM (SELECT code, count(*) AS records FROM coded GROUP BY 1) c LEFT JOIN ranked r ON r.code = c.code AND r.place = 1
"""


def code_meanings(clean: DataFrame) -> DataFrame:
    """One row per numeric code: its likeliest text, the votes for it and for others, and the code's records.

    Codes compare without leading zeros, texts in upper case. A report that holds a contract both
    ways gives one vote, however often it repeats them, so records are reduced to
    the different statuses of each contract before they meet.
    """
    is_code = F.col("cod_situ").rlike("^[0-9]+$")
    status = F.when(is_code, F.regexp_extract("cod_situ", "^0*([0-9]+)$", 1)).otherwise(F.upper("cod_situ"))
    held = (
        clean.where("cod_situ <> ''")
        .groupBy("delivery_id", *KEY, is_code.alias("is_code"), status.alias("status"))
        .agg(F.count("*").alias("records"))
    )
    codes = held.where("is_code").withColumnRenamed("status", "code")
    texts = held.where("not is_code").select("delivery_id", *KEY, F.col("status").alias("meaning"))
    votes = codes.join(texts, ["delivery_id", *KEY]).groupBy("code", "meaning").agg(F.count("*").alias("votes"))
    first = F.min(F.struct((-F.col("votes")).alias("order"), "meaning", "votes")).alias("first")
    chosen = votes.groupBy("code").agg(first, F.sum("votes").alias("all_votes"))
    return (
        codes.groupBy("code")
        .agg(F.sum("records").alias("records"))
        .join(chosen, "code", "left")
        .select(
            "code",
            F.col("first.meaning").alias("meaning"),
            F.coalesce("first.votes", F.lit(0)).cast("bigint").alias("votes"),
            F.coalesce(F.col("all_votes") - F.col("first.votes"), F.lit(0)).cast("bigint").alias("other_votes"),
            "records",
        )
    )


def status_code_meanings(spark: SparkSession, folder: str) -> DataFrame:
    """The status text that each numeric code in the accepted reports stands for."""
    return code_meanings(ReportSet.from_folder(spark, folder).clean)
