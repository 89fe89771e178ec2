"""Key and reference checks of warehouse tables, run before anything is written.

Each check returns its offenders as a DataFrame; an empty result means the
tables may be loaded. :func:`require_empty` writes all offenders to a table and
raises an error that names it.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar import schemas
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES
from hangar.session import checkpoint_dir


class IntegrityError(RuntimeError):
    """Rows that break a key, reference or loadability rule; nothing was published.

    ``problems_path`` is the table that lists every one of them.
    """

    def __init__(self, message: str, problems_path: str | None = None):
        super().__init__(message)
        self.problems_path = problems_path


def key_text(columns: Sequence[str]) -> Column:
    """Key parts as text joined with '|' (dates as YYYY-MM-DD)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def _any_null(columns: Sequence[str]) -> Column:
    return functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def primary_key_problems(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Duplicate keys (one row per key value) and NULL keys (one row per table) of each table.

    Columns: table_name, problem ('duplicate' or 'null_key'), key_value, rows.
    The keys of all tables are stacked as text and counted in one aggregation,
    so the check costs a single shuffle however many tables it covers.
    """
    keys = keys or {name: key for name, (_, key) in schemas.WAREHOUSE_TABLES.items()}
    stacked = _union(
        [
            tables[name].select(
                F.lit(name).alias("table_name"),
                _any_null(key).alias("_null"),
                F.when(~_any_null(key), key_text(key)).alias("key_value"),
            )
            for name, key in keys.items()
        ]
    )
    counted = stacked.groupBy("table_name", "_null", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("_null") | (F.col("rows") > 1)).select(
        "table_name",
        F.when(F.col("_null"), F.lit("null_key")).otherwise(F.lit("duplicate")).alias("problem"),
        "key_value",
        "rows",
    )


def foreign_key_problems(
    tables: Mapping[str, DataFrame],
    references: Sequence[tuple[str, Sequence[str], str, Sequence[str]]] = tuple(schemas.FOREIGN_KEYS),
) -> DataFrame:
    """Child rows whose key has no parent row, one row per (child, parent, key value).

    Columns: child_table, reference, key_value, orphan_rows. NULL keys are left
    to the primary-key check. All references are checked by one anti join of
    stacked child keys against stacked parent keys.
    """
    children = _union(
        [
            tables[child]
            .where(~_any_null(child_cols))
            .select(F.lit(child).alias("child_table"), F.lit(parent).alias("reference"), key_text(child_cols).alias("key_value"))
            for child, child_cols, parent, _ in references
        ]
    )
    parent_keys = {(parent, tuple(parent_cols)) for _, _, parent, parent_cols in references}
    parents = _union(
        [
            tables[parent].select(F.lit(parent).alias("reference"), key_text(parent_cols).alias("key_value"))
            for parent, parent_cols in sorted(parent_keys)
        ]
    ).distinct()
    # Each key is counted before the join, so a month or reporteur with very many rows joins once.
    counted = children.groupBy("child_table", "reference", "key_value").agg(F.count(F.lit(1)).alias("orphan_rows"))
    orphans = counted.join(parents, ["reference", "key_value"], "left_anti")
    return orphans.select("child_table", "reference", "key_value", "orphan_rows")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def require_empty(problems: DataFrame, what: str, sample: int = 20, kinds: Sequence[str] = ()) -> None:
    """Raise :class:`IntegrityError` when ``problems`` has rows, after writing all of them to a problems table.

    The table lies in the shared checkpoint folder. The message names it, gives
    the exact number of offenders (per combination of ``kinds``), and lists up to
    ``sample`` of them. Only these bounded results reach the Spark driver.
    """
    spark = problems.sparkSession
    path = f"{checkpoint_dir(spark)}/problems/{uuid.uuid4().hex}"
    problems.write.parquet(path)
    written = spark.read.schema(problems.schema).parquet(path)
    counts = written.groupBy(*kinds).agg(F.count(F.lit(1)).alias("_offenders")).where("_offenders > 0").collect()
    if not counts:
        return
    summary = ", ".join(
        f"{'/'.join(str(row[k]) for k in kinds) or 'offenders'}: {row['_offenders']}"
        for row in sorted(counts, key=lambda r: tuple(str(r[k]) for k in kinds))
    )
    listed = "; ".join(", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in written.limit(sample).collect())
    raise IntegrityError(f"{what}: {summary}; all are listed in {path}; first offenders: {listed}", path)


def _integrity_sql() -> tuple[str, str]:
    pk_parts = []
    for name, (_, key) in schemas.WAREHOUSE_TABLES.items():
        text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
        any_null = " OR ".join(f"{k} IS NULL" for k in key)
        pk_parts.append(
            f"SELECT '{name}' AS table_name, 'duplicate' AS problem, {text} AS key_value, count(*) AS rows "
            f"FROM {name} WHERE NOT ({any_null}) GROUP BY {', '.join(key)} HAVING count(*) > 1"
        )
        pk_parts.append(
            f"SELECT '{name}', 'null_key', CAST(NULL AS VARCHAR), count(*) FROM {name} "
            f"WHERE {any_null} HAVING count(*) > 0"
        )
    fk_parts = []
    for child, child_cols, parent, parent_cols in schemas.FOREIGN_KEYS:
        c, p = child_cols[0], parent_cols[0]
        fk_parts.append(
            f"SELECT '{child}' AS child_table, '{parent}' AS reference, CAST({c} AS VARCHAR) AS key_value, "
            f"count(*) AS orphan_rows FROM {child} WHERE {c} IS NOT NULL "
            f"AND {c} NOT IN (SELECT {p} FROM {parent} WHERE {p} IS NOT NULL) GROUP BY {c}"
        )
    return (
        f"WITH {WAREHOUSE_SQL_CTES}\n" + "\nUNION ALL\n".join(pk_parts),
        f"WITH {WAREHOUSE_SQL_CTES}\n" + "\nUNION ALL\n".join(fk_parts),
    )


# Reference SQL (DuckDB dialect) of both checks over the candidate tables built from the sources.
CHECK_PRIMARY_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL = _integrity_sql()
