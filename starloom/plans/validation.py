"""Load rules of an extract: keys, required columns, lengths and foreign keys.

An extract may load only when all six tables pass all four rules.  The same
functions serve a single extract (the load stage, ``by=()``) and every
extract at once (reports, ``by=("extract_ts",)``), so both use the same
definition of a violation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import (
    attach_missing,
    foreign_key_violations,
    missing_parent_values,
    not_null_violations,
    primary_key_violations,
    rows_over_limits,
    rows_with_null,
    value_bound_violations,
)
from starloom.spec import DIM_CUSTOMER_LIMITS, SOURCE_TABLES, SOURCES, TableSpec

RULES = ("primary_key", "not_null", "foreign_key", "value_bounds")


def _fk_flag(df: DataFrame, spec: TableSpec, tables: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Adds ``__fk_bad``: the row's non-NULL foreign key has no parent in its batch."""
    flag = F.lit(False)
    for i, fk in enumerate(spec.foreign_keys):
        marker = f"__missing_{i}"
        missing = missing_parent_values(df, fk.column, tables[fk.parent], fk.parent_column, by)
        df, any_missing = attach_missing(df, fk.column, missing, marker, by)
        if any_missing:
            flag = flag | F.col(marker).isNotNull()
    return df.withColumn("__fk_bad", flag)


def flagged_rows(tables: dict[str, DataFrame], spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Rows of one table with a boolean per row-level rule.

    ``__nn_bad``: a required column is NULL; ``__vb_bad``: a text is over its
    landing limit; ``__fk_bad``: a foreign key has no parent.
    """
    df = tables[spec.name]
    df = df.withColumn("__nn_bad", rows_with_null(spec.required_columns)).withColumn(
        "__vb_bad", rows_over_limits(spec.limits)
    )
    if spec.foreign_keys:
        df = _fk_flag(df, spec, tables, by)
    else:
        df = df.withColumn("__fk_bad", F.lit(False))
    return df


def violation_counts(tables: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Violating rows per batch, table and rule: ``by..., table_name, rule, violating_rows``.

    A row breaking one rule twice counts once for it; exact repeats count
    each time.  Batches in which a table has rows get all four rules, zeros
    included.
    """
    parts = []
    for spec in SOURCE_TABLES:
        df = tables[spec.name]
        keyed = df.groupBy(*by, spec.key).agg(F.count(F.lit(1)).alias("n"))
        pk = keyed.groupBy(*by).agg(
            F.sum(F.when(F.col(spec.key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("v")
        )
        pk = pk.select(*by, F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                       F.col("v").cast("bigint").alias("violating_rows"))
        flags = flagged_rows(tables, spec, by).groupBy(*by).agg(
            F.count_if("__nn_bad").alias("not_null"),
            F.count_if("__fk_bad").alias("foreign_key"),
            F.count_if("__vb_bad").alias("value_bounds"),
        )
        rows = flags.select(
            *by,
            F.lit(spec.name).alias("table_name"),
            F.inline(
                F.array(
                    *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violating_rows"))
                      for r in ("not_null", "foreign_key", "value_bounds")]
                )
            ),
        )
        parts.append(pk)
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_evidence(tables: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """A cheap test of the load rules: ``by..., table_name, rule, evidence``.

    Every batch with any violation gets a positive ``evidence`` for the rule
    it breaks, and a clean batch gets none, so this decides whether an
    extract may load.  Key, NULL and length counts are exact row counts;
    foreign keys count child rows per missing value, so a row missing two
    parents counts twice.

    Each table is grouped once by its key, which yields duplicate keys, the
    row-rule counts and the parent key set for its children in one shuffle;
    each foreign key adds one shuffle of the child's distinct values,
    reduced map-side, against that key set.
    """
    keyed = {}
    parts = []
    for spec in SOURCE_TABLES:
        df = tables[spec.name]
        keyed[spec.name] = df.groupBy(*by, spec.key).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(rows_with_null(spec.required_columns)).alias("nn"),
            F.count_if(rows_over_limits(spec.limits)).alias("vb"),
        )
    for spec in SOURCE_TABLES:
        k = keyed[spec.name]
        bad_key = F.col(spec.key).isNull() | (F.col("n") > 1)
        per_batch = k.groupBy(*by).agg(
            F.sum(F.when(bad_key, F.col("n")).otherwise(0)).alias("primary_key"),
            F.sum("nn").alias("not_null"),
            F.sum("vb").alias("value_bounds"),
        )
        parts.append(per_batch.select(*by, F.lit(spec.name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("evidence"))
            for r in ("primary_key", "not_null", "value_bounds")
        ]))))
        for fk in spec.foreign_keys:
            parent_keys = keyed[fk.parent].select(*by, F.col(fk.parent_column).alias("__parent"))
            values = tables[spec.name].where(F.col(fk.column).isNotNull()).groupBy(*by, fk.column).agg(
                F.count(F.lit(1)).alias("__rows"))
            cond = [values[c] == parent_keys[c] for c in by] + [values[fk.column] == parent_keys["__parent"]]
            miss = values.join(parent_keys, on=cond, how="left_anti")
            parts.append(miss.groupBy(*by).agg(F.sum("__rows").cast("bigint").alias("evidence")).select(
                *by, F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"), "evidence"))
    out = _union(parts)
    return out.where(F.col("evidence") > 0)


def quarantine(tables: dict[str, DataFrame], by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The failing rows of each table, with their columns and the rule they break.

    A row breaking several rules appears once per rule.
    """
    out = {}
    for spec in SOURCE_TABLES:
        df = tables[spec.name]
        cols = df.columns
        counted = df.groupBy(*by, spec.key).agg(F.count(F.lit(1)).alias("__n"))
        dup = counted.where(F.col("__n") > 1).select(*by, spec.key, F.lit(True).alias("__dup"))
        flagged = flagged_rows(tables, spec, by).join(dup, on=[*by, spec.key], how="left")
        rules = F.array(
            F.when(F.col(spec.key).isNull() | F.col("__dup").isNotNull(), F.lit("primary_key")),
            F.when(F.col("__nn_bad"), F.lit("not_null")),
            F.when(F.col("__fk_bad"), F.lit("foreign_key")),
            F.when(F.col("__vb_bad"), F.lit("value_bounds")),
        )
        out[spec.name] = flagged.select(*cols, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return out


def primary_key_report(tables: dict[str, DataFrame], by: Sequence[str] = ("extract_ts",)) -> DataFrame:
    """``table_name, by..., key_value, occurrences`` over the six source tables."""
    parts = [
        primary_key_violations(tables[s.name], s.key, by).select(
            F.lit(s.source_name).alias("table_name"), *by, "key_value", "occurrences"
        )
        for s in SOURCE_TABLES
    ]
    return _union(parts)


def not_null_report(tables: dict[str, DataFrame], by: Sequence[str] = ("extract_ts",)) -> DataFrame:
    """``table_name, by..., column_name, null_rows`` for required columns with NULLs."""
    parts = [
        not_null_violations(tables[s.name], s.required_columns, by).select(
            F.lit(s.source_name).alias("table_name"), *by, "column_name", F.col("null_rows").cast("bigint")
        )
        for s in SOURCE_TABLES
    ]
    return _union(parts)


def foreign_key_report(tables: dict[str, DataFrame], by: Sequence[str] = ("extract_ts",)) -> DataFrame:
    """``fk_name, by..., child_key, missing_value`` for every orphan child row."""
    parts = []
    for s in SOURCE_TABLES:
        for fk in s.foreign_keys:
            v = foreign_key_violations(tables[s.name], fk.column, tables[fk.parent], fk.parent_column, s.key, by)
            parts.append(v.select(F.lit(f"{s.name}.{fk.column}").alias("fk_name"), *by, "child_key", "missing_value"))
    return _union(parts)


def value_bounds_report(tables: dict[str, DataFrame], by: Sequence[str] = ("extract_ts",)) -> DataFrame:
    """Texts over their limits: the landing limits, and the customer dimension's 100 characters."""
    parts = []
    for s in SOURCE_TABLES:
        if s.limits:
            parts.append(value_bound_violations(tables[s.name], s.key, s.limits, "landing", by)
                         .withColumn("table_name", F.lit(s.source_name)))
    customer = SOURCES["customer"]
    parts.append(value_bound_violations(tables["customer"], customer.key, DIM_CUSTOMER_LIMITS, "dimension", by)
                 .withColumn("table_name", F.lit(customer.source_name)))
    out = _union(parts)
    return out.select("table_name", *by, "key_value", "column_name", "rule", "max_length", "length")


def violation_report(tables: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Per extract, table and rule: violating rows, and whether the whole extract may load.

    ``counts`` (``extract_ts, table_name, rule, violating_rows``, non-zero
    only) may come from an existing quarantine; otherwise it is computed.
    """
    by = ("extract_ts",)
    if counts is None:
        counts = violation_counts(tables, by)
    frame = None
    for df in tables.values():
        t = df.select("extract_ts").distinct()
        frame = t if frame is None else frame.union(t)
    frame = frame.distinct().select(
        "extract_ts",
        F.inline(F.array(*[F.struct(F.lit(s.name).alias("table_name"), F.lit(r).alias("rule"))
                           for s in SOURCE_TABLES for r in RULES])),
    )
    full = frame.join(counts, on=["extract_ts", "table_name", "rule"], how="left").withColumn(
        "violating_rows", F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint")
    )
    verdict = full.groupBy("extract_ts").agg((F.sum("violating_rows") == 0).alias("loadable"))
    return full.join(verdict, on="extract_ts").select(
        "extract_ts", F.concat(F.lit("src_"), F.col("table_name")).alias("table_name"), "rule",
        "violating_rows", "loadable",
    )


def table_rule_counts(tables: dict[str, DataFrame], spec: TableSpec, by: Sequence[str]) -> DataFrame:
    """Violations of one table alone, without foreign keys: the per-table acceptance rule."""
    df = tables[spec.name]
    keyed = df.groupBy(*by, spec.key).agg(F.count(F.lit(1)).alias("n"))
    pk = keyed.groupBy(*by).agg(
        F.sum(F.when(F.col(spec.key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("v")
    )
    other = df.groupBy(*by).agg(
        (F.count_if(rows_with_null(spec.required_columns)) + F.count_if(rows_over_limits(spec.limits))).alias("v")
    )
    return pk.unionByName(other).groupBy(*by).agg(F.sum("v").cast("bigint").alias("violations"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

