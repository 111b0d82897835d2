"""Relational event table: stage a batch over JDBC, then merge it in one set-based statement.

1. The batch is reduced to one row per key (last arrival wins) and appended to a staging table with its
   batch id, in parallel from the executors (Spark's JDBC writer, ``batchsize`` rows per round trip).
2. One ``MERGE`` (or ``INSERT ... ON DUPLICATE KEY UPDATE`` for MySQL) applies the staged rows of that
   batch to the target inside one transaction; staged rows are then deleted unless kept for audit.
Identifiers are allow-listed; values only travel as bind parameters.  Creating the tables is opt-in.
Running it needs a database reachable by every executor.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.operators.merge import last_per_key

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")


def check_identifier(name: str) -> str:
    if not IDENTIFIER.fullmatch(name or ""):
        raise ValueError(f"identifier not allowed: {name!r}")
    return name


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str], update_columns: list[str] | None,
                    dialect: str = "ansi", batch_column: str = "batch_id") -> str:
    """The statement that applies the staged rows of one batch (``?`` is the batch id)."""
    for n in [target, staging, batch_column, *keys, *columns]:
        check_identifier(n)
    non_keys = [c for c in columns if c not in keys]
    upd = non_keys if update_columns is None else [check_identifier(c) for c in update_columns]
    if any(c in keys for c in upd):
        raise ValueError("key columns cannot be updated")
    col_list = ", ".join(columns)
    if dialect == "mysql":
        tail = ", ".join(f"{c} = VALUES({c})" for c in upd) if upd else f"{keys[0]} = {keys[0]}"
        return (f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging} WHERE {batch_column} = ? "
                f"ON DUPLICATE KEY UPDATE {tail}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sql = f"MERGE INTO {target} t USING (SELECT {col_list} FROM {staging} WHERE {batch_column} = ?) s ON ({on})"
    if upd:
        sql += " WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{c} = s.{c}" for c in upd)
    sql += f" WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES (" + ", ".join(f"s.{c}" for c in columns) + ")"
    return sql


def write_jdbc(rows: DataFrame, url: str, target: str, staging: str, keys: list[str], columns: list[str],
               batch_id: int, update_columns: list[str] | None = None, properties: dict | None = None,
               dialect: str = "ansi", keep_staged: bool = False, batchsize: int = 1000) -> int:
    """Stage ``rows`` (with ``arrival``) and merge them into ``target``; returns the staged row count."""
    props = dict(properties or {})
    sql = merge_statement(target, staging, keys, columns, update_columns, dialect)
    staged = last_per_key(rows, keys, ["arrival"], columns).select(*columns).withColumn("batch_id", F.lit(batch_id).cast("long"))
    staged.write.option("batchsize", batchsize).jdbc(url, check_identifier(staging), mode="append", properties=props)
    jvm = rows.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.prepareStatement(sql)
        stmt.setLong(1, batch_id)
        stmt.executeUpdate()
        if not keep_staged:
            cleanup = conn.prepareStatement(f"DELETE FROM {staging} WHERE batch_id = ?")
            cleanup.setLong(1, batch_id)
            cleanup.executeUpdate()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return staged.count()
