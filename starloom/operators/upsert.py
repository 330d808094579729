"""Type-1 upserts with audit stamps, for one run or for a whole history of runs.

The rules, for a key and a run at ``run_ts``:

* key only in the incoming rows: inserted, ``created_at = updated_at = run_ts``
  and a new surrogate id;
* key on both sides: the updated columns take the incoming values, NULLs
  included; id, insert-only columns and ``created_at`` stay; ``updated_at``
  becomes ``run_ts`` only when a tracked column changed between two non-NULL
  values (or, with ``null_safe``, to or from NULL);
* key only in the stored table: the row stays as it is.

Which side a value comes from is decided by a presence marker, never by
``coalesce``, so an incoming NULL overwrites a stored value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.change import any_changed, conditional_touch
from starloom.functions.time import ts_literal

_IN_T = "__in_target"
_IN_S = "__in_source"


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    update: Sequence[str],
    track: Sequence[str],
    run_ts: dt.datetime | str | Column,
    insert_only: Sequence[str] = (),
    id_col: str | None = None,
    new_id: Column | None = None,
    null_safe: bool = False,
    changed_col: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key`` and return the new table.

    ``columns`` is the stored column order without ``id_col`` and the audit
    stamps; it must hold ``key``, every ``update`` and every ``insert_only``
    column.  ``new_id`` computes the surrogate of an inserted row from its
    key, after the join, so that no shuffle carries it.  The key must be unique on both sides; the load
    validation guarantees it for incoming rows.

    With ``changed_col``, that column (stored in ``target`` too) holds the run
    that inserted the row or last changed any updated column, to or from NULL
    included.  Unlike ``updated_at`` it finds every row that a run altered.

    One full outer join on the key does the work, so both sides are
    shuffled once on the key and no side is broadcast.  ``target=None``
    stands for an empty table: every row is inserted and no join is planned.
    """
    run = ts_literal(run_ts)
    if target is None:
        return insert_all(source, columns, run, id_col, new_id, changed_col)
    src_cols = [key] + [c for c in columns if c != key and (c in update or c in insert_only)]
    s = source.select(*[F.col(c) for c in src_cols], F.lit(True).alias(_IN_S))
    tgt_cols = ([id_col] if id_col else []) + list(columns) + ["created_at", "updated_at"] + ([changed_col] if changed_col else [])
    t = target.select(*tgt_cols, F.lit(True).alias(_IN_T))

    joined = t.alias("t").join(s.alias("s"), on=key, how="full_outer")
    in_t = F.col(f"t.{_IN_T}").isNotNull()
    in_s = F.col(f"s.{_IN_S}").isNotNull()
    changed = any_changed([(F.col(f"t.{c}"), F.col(f"s.{c}")) for c in track], null_safe)

    out: list[Column] = []
    if id_col:
        inserted_id = new_id if new_id is not None else F.lit(None).cast("string")
        out.append(F.when(in_t, F.col(f"t.{id_col}")).otherwise(inserted_id).alias(id_col))
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c in update:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in insert_only:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    out.append(F.when(in_t, F.col("t.created_at")).otherwise(run).alias("created_at"))
    touched = conditional_touch(in_s & changed, F.col("t.updated_at"), run)
    out.append(F.when(~in_t, run).otherwise(touched).alias("updated_at"))
    if changed_col:
        altered = ~in_t | (in_s & any_changed([(F.col(f"t.{c}"), F.col(f"s.{c}")) for c in update], null_safe=True))
        out.append(F.when(altered, run).otherwise(F.col(f"t.{changed_col}")).alias(changed_col))
    return joined.select(*out)


def insert_all(source: DataFrame, columns: Sequence[str], run: Column, id_col: str | None = None,
               new_id: Column | None = None, changed_col: str | None = None) -> DataFrame:
    """Every source row as a new row stamped ``run``: the upsert into an empty table."""
    out: list[Column] = []
    if id_col:
        out.append((new_id if new_id is not None else F.lit(None).cast("string")).alias(id_col))
    out += [F.col(c) for c in columns]
    stamps = ["created_at", "updated_at"] + ([changed_col] if changed_col else [])
    return source.select(*out, *(run.alias(c) for c in stamps))


def replay_upserts(
    extracts: DataFrame,
    key: str,
    columns: Sequence[str],
    update: Sequence[str],
    track: Sequence[str],
    insert_only: Sequence[str] = (),
    id_col: str | None = None,
    new_id: Column | None = None,
    ts_col: str = "extract_ts",
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply every extract in ``extracts`` in ``ts_col`` order, from an empty table.

    Gives the same table as calling :func:`upsert` once per extract with
    ``run_ts`` equal to the extract time, but in one pass: rows are
    partitioned by key once, each row is compared with the key's previous
    accepted row (which is exactly what the stored row holds at that point,
    because every upsert overwrites all updated columns), and one aggregate
    keeps the first and last values and the last touch.  The key must be
    unique within each extract.

    Returns ``(table, per_extract)`` where ``per_extract`` has one row per
    extract time with the keys ``inserted`` and ``touched`` by it.
    """
    cols = [key] + [c for c in columns if c != key]
    rows = extracts.select(*cols, F.col(ts_col).alias("__ts"))
    w = Window.partitionBy(key).orderBy("__ts")
    prev = [(F.lag(F.col(c)).over(w), F.col(c)) for c in track]
    first = F.row_number().over(w) == 1
    events = rows.withColumn("__first", first).withColumn(
        "__touch", (~F.col("__first")) & any_changed(prev, null_safe)
    )

    last_vals = F.max_by(F.struct(*[F.col(c) for c in update]), F.col("__ts"))
    first_vals = F.min_by(F.struct(*[F.col(c) for c in insert_only]), F.col("__ts"))
    agg = events.groupBy(key).agg(
        last_vals.alias("__last"),
        first_vals.alias("__first_vals"),
        F.min("__ts").alias("created_at"),
        F.max(F.when(F.col("__touch"), F.col("__ts"))).alias("__touched_at"),
    )
    out: list[Column] = []
    if id_col:
        out.append((new_id if new_id is not None else F.lit(None).cast("string")).alias(id_col))
    for c in cols:
        if c == key:
            out.append(F.col(key))
        elif c in update:
            out.append(F.col(f"__last.{c}").alias(c))
        elif c in insert_only:
            out.append(F.col(f"__first_vals.{c}").alias(c))
    out.append(F.col("created_at"))
    out.append(F.coalesce(F.col("__touched_at"), F.col("created_at")).alias("updated_at"))
    table = agg.select(*out)

    per_extract = events.groupBy(F.col("__ts").alias(ts_col)).agg(
        F.count_if(F.col("__first")).alias("inserted"),
        F.count_if(F.col("__touch")).alias("touched"),
    )
    return table, per_extract
