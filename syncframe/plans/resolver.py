"""Registry contracts that unmatched report keys probably mean, scored by what stewards confirmed before."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..operators.clean import KEY
from ..operators.ingest import ReportSpec
from ..session import new_run_dir
from ..sources.tables import SyncInputs, read_table
from .corrections import CORRECTIONS, SUPPLIER, key_meanings
from .keys import unmatched_keys
from .reports import RECORD_ORDER, ReportSet

# Longer codes are only compared by their form: the index holds one entry for each character of a code.
MAX_INDEXED_CODE = 40
EVIDENCE = ("code_match", "year_match", "supplier_match")


def _form(code: Column) -> Column:
    """A code in upper case, without blanks around it or zeros before its final number."""
    return F.regexp_replace(F.upper(trim_ws(code)), "(^|[^0-9])0+([0-9]+)$", "$1$2")


def _indexed(form: Column) -> Column:
    """The form and all that is left of it without one character: codes one edit apart share an entry."""
    places = F.when(F.char_length(form).between(2, MAX_INDEXED_CODE), F.sequence(F.lit(1), F.char_length(form))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.char_length(form))))
    return F.array_distinct(F.concat(F.array(form), shorter))


def candidates(keys: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows that each key (code, year, supplier) may mean, with how code, year and supplier agree.

    A row qualifies if its code has the same form, in any year, or is one edit away and of a
    year that is at most one off.
    """
    rows = registry.where("cod_contrato is not null").select(
        "contract_id",
        F.col("cod_contrato").alias("registry_code"),
        F.col("ano_contrato").alias("registry_year"),
        F.upper(trim_ws(F.col("fornecedor"))).alias("registry_supplier"),
        _form(F.col("cod_contrato")).alias("registry_form"),
    )
    rows = rows.withColumn("entry", F.explode(_indexed(F.col("registry_form"))))
    asked = keys.withColumn("form", _form(F.col("cod_contrato"))).withColumn("entry", F.explode(_indexed(F.col("form"))))
    same_form, years_off = F.col("form") == F.col("registry_form"), F.abs(F.col("ano_contrato") - F.col("registry_year"))
    code = F.when(F.col("cod_contrato") == trim_ws(F.col("registry_code")), "same").when(same_form, "same form").otherwise("one edit")
    year = F.when(years_off.isNull(), "unknown").when(years_off == 0, "same").when(years_off == 1, "one off").otherwise("other")
    supplier = F.when(F.upper("supplier") == F.col("registry_supplier"), "same").when(F.col("supplier").isNull() | F.col("registry_supplier").isNull(), "unknown").otherwise("other")
    return (
        asked.join(rows, "entry")
        # Rows of the same form share several entries and meet in the first only.
        .where((same_form & (F.col("entry") == F.col("form"))) | (~same_form & (years_off <= 1)))
        .select(*KEY, "contract_id", "registry_code", "registry_year", code.alias("code_match"), year.alias("year_match"), supplier.alias("supplier_match"))
        .distinct()
    )


def learned_score(pairs: DataFrame, meanings: DataFrame) -> Column:
    """The chance that a candidate is the contract meant, from the candidates of keys with a known meaning.

    Each kind of agreement adds the logarithm of how much commoner it is among right candidates than
    among wrong ones. Only counts come to the driver, one row for each of at most 48 combinations.
    """
    right = F.coalesce(F.col("contract_id") == F.col("meant"), F.lit(False))
    known = pairs.join(meanings.select(*KEY, F.col("contract_id").alias("meant")), list(KEY))
    counts = known.groupBy(*EVIDENCE, right.alias("right")).count().collect()
    totals = {flag: sum(row["count"] for row in counts if row["right"] == flag) for flag in (True, False)}
    score = F.lit(math.log((totals[True] + 1) / (totals[False] + 1)))
    for name in EVIDENCE:
        levels = sorted({row[name] for row in counts})
        weight = F.lit(0.0)
        for level in levels:
            seen = {flag: sum(row["count"] for row in counts if row["right"] == flag and row[name] == level) for flag in totals}
            share = {flag: (seen[flag] + 1) / (totals[flag] + len(levels)) for flag in totals}
            weight = F.when(F.col(name) == level, math.log(share[True] / share[False])).otherwise(weight)
        score = score + weight
    return 1 / (1 + F.exp(-score))


def resolve(keys: DataFrame, registry: DataFrame, meanings: DataFrame) -> DataFrame:
    """The likeliest registry row for each of ``keys`` that has candidates, with its score from 0 to 1.

    ``meanings`` (key, contract_id) is what stewards confirmed; null stands for "in no registry". Among equal scores
    the smallest contract_id wins.
    """
    known = meanings.select(*KEY).join(keys, list(KEY), "left_anti").withColumn("supplier", F.lit(None).cast("string"))
    path = new_run_dir(keys.sparkSession, "match_candidates")
    candidates(keys.unionByName(known), registry).write.parquet(path)
    pairs = keys.sparkSession.read.parquet(path)
    scored = pairs.withColumn("score", learned_score(pairs, meanings)).join(keys.select(*KEY), list(KEY), "left_semi")
    best = F.max(F.struct("score", (-F.col("contract_id")).alias("order"), "contract_id", "registry_code", "registry_year")).alias("best")
    return scored.groupBy(*KEY).agg(best).select(*KEY, "best.contract_id", "best.registry_code", "best.registry_year", "best.score")


def keys_to_resolve(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Report keys without a registry row, with the supplier that their last record names."""
    named = F.max(F.when(F.col(SUPPLIER) != "", F.struct(*RECORD_ORDER, SUPPLIER))).alias("named")
    latest = clean.groupBy(*KEY).agg(named)
    return unmatched_keys(latest, registry).select(*KEY, F.col(f"named.{SUPPLIER}").alias("supplier"))


def unmatched_key_resolver(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed registry contracts for all unmatched report keys, learned from the stewards' corrections."""
    inputs = SyncInputs.from_folder(spark, folder)
    clean = ReportSet.from_inputs(inputs, ReportSpec(extra=(SUPPLIER,))).clean
    return resolve(keys_to_resolve(clean, inputs.registry), inputs.registry, key_meanings(read_table(spark, folder, CORRECTIONS)))
