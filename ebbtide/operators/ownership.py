"""Which rows are held on a customer, in tables with a customer id and in those that reach one over a parent's key.

Customers are chosen by a condition on their id, for example
``lambda c: c.isin(ids)`` for a list or a one-column DataFrame of ids, or an
:class:`~ebbtide.operators.archive.Exemption`'s ``predicate``. Null ids and null
keys never match. Rows are counted per key before they meet its owner, so a key
with very many rows costs one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.report import union_all
from ebbtide.operators.split import Split, delete_by_keys, split_where

CUSTOMER = "customer_id"
Customers = Callable[[Column], Column]


class Parent(NamedTuple):
    """The table, with a customer id, whose rows own those with the same key."""

    table: str
    key: str


def owners(parent: DataFrame, key: str, customers: Customers) -> DataFrame:
    """The keys that lead to chosen customers, each once, with the customer (the lowest id if a key has several)."""
    rows = parent.filter(customers(F.col(CUSTOMER)) & F.col(key).isNotNull())
    return rows.groupBy(key).agg(F.min(CUSTOMER).alias(CUSTOMER))


def held_split(name: str, rows: DataFrame, frames: Mapping[str, DataFrame], parents: Mapping[str, Parent], customers: Customers) -> Split:
    """Those of some rows of the table ``name`` that are held on chosen customers, split from the rest."""
    if name in parents:
        table, key = parents[name]
        return delete_by_keys(rows, owners(frames[table], key, customers), key)
    return split_where(rows, customers(F.col(CUSTOMER)))


def held_splits(frames: Mapping[str, DataFrame], parents: Mapping[str, Parent], customers: Customers) -> dict[str, Split]:
    """Each table's rows that are held on chosen customers, split from the rest."""
    return {name: held_split(name, df, frames, parents, customers) for name, df in frames.items()}


def held_counts(frames: Mapping[str, DataFrame], parents: Mapping[str, Parent], customers: Customers, count_col: str) -> DataFrame:
    """``(table_name, customer_id, count_col)``: rows held on each chosen customer, where there are any."""
    own = [df.filter(customers(F.col(CUSTOMER))).select(F.lit(name).alias("table_name"), CUSTOMER, F.lit(1).alias("_n")) for name, df in frames.items() if name not in parents]
    for name, (table, key) in parents.items():
        per_key = frames[name].filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        own.append(per_key.join(owners(frames[table], key, customers), key).select(F.lit(name).alias("table_name"), CUSTOMER, "_n"))
    return union_all(own).groupBy("table_name", CUSTOMER).agg(F.sum("_n").cast("bigint").alias(count_col))


def held_records(frames: Mapping[str, DataFrame], parents: Mapping[str, Parent], customers: Customers) -> DataFrame:
    """Every row held on chosen customers as ``(customer_id, table_name, record_id, record)``.

    ``record_id`` is the table's first column. ``record`` is a JSON object with
    every column, nulls included; times are ISO 8601 to the microsecond.
    """
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}
    out = []
    for name, df in frames.items():
        record = [F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("record_id"), F.to_json(F.struct(*df.columns), options).alias("record")]
        if name in parents:
            table, key = parents[name]
            rows = df.select(F.col(key).alias("_key"), *record).join(owners(frames[table], key, customers).withColumnRenamed(key, "_key"), "_key")
        else:
            rows = df.filter(customers(F.col(CUSTOMER))).select(CUSTOMER, *record)
        out.append(rows.select(CUSTOMER, "table_name", "record_id", "record"))
    return union_all(out)
