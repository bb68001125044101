"""Primary key, foreign key and not-null checks. Parquet enforces none of these constraints, so jobs check them.

Keys are compared as bitmaps of 64 consecutive values. Loads assign sequential keys, so this shuffles 1/64 of the
data that grouping by key would, and sparse keys cost no more than that grouping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.bitmaps import bit_mask, bitmap_block_index
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import TEXT, Table
from tallyhouse.sources.scratch import materialize

# Key roles: primary key of a stored row, of a new row, of a new row containing a null, or foreign key.
_STORED, _ADDED, _INCOMPLETE, _REFERRED = range(4)


class ConstraintViolation(ValueError):
    """Raised when rows about to be committed violate a model constraint."""


def find_orphan_keys(model: SalesModel, tables: Sequence[Table]) -> DataFrame:
    """Return foreign key values that have no parent row, with their row counts. Null keys are ignored."""
    return union_all(
        model.table(table)
        .filter(isnotnull(parent.key))
        .groupBy(parent.key)
        .agg(count("*").alias("row_count"))
        .transform(model.follow, parent, how="left_anti")
        .select(
            lit(table.name).alias("table_name"),
            lit(parent.key).alias("column_name"),
            col(parent.key).alias("missing_id"),
            "row_count",
        )
        for table in tables
        for parent in table.parents
    )


def find_duplicate_keys(model: SalesModel, tables: Sequence[Table]) -> DataFrame:
    """Return duplicate primary keys. `distinct_rows` is 1 for exact duplicates and higher for conflicting rows.

    Key bitmaps identify the blocks that contain duplicates; full rows are compared only within those blocks.
    """
    keys = union_all(
        model.table(table).select(
            lit(table_no).alias("table_no"), col(table.key).alias("key")
        )
        for table_no, table in enumerate(tables)
    )
    duplicate_blocks = materialize(
        keys.groupBy("table_no", bitmap_block_index("key").alias("block"))
        .agg((count("key") > bit_count(bit_or(bit_mask("key")))).alias("has_repeat"))
        .filter("has_repeat")
    )
    affected_table_nos = {
        row.table_no for row in duplicate_blocks.select("table_no").distinct().collect()
    }

    def count_row_versions(table_no: int, table: Table) -> DataFrame:
        df = model.table(table).withColumn("block", bitmap_block_index(table.key))
        blocks = duplicate_blocks.filter(col("table_no") == table_no).select("block")
        return (
            lookup_join(df, blocks, "block", "left_semi", hot_in=df)
            .groupBy(*table.columns)
            .count()
            .select(
                lit(table.name).alias("table_name"),
                col(table.key).alias("key_value"),
                "count",
            )
        )

    return (
        union_all(
            count_row_versions(table_no, tables[table_no])
            for table_no in sorted(affected_table_nos) or [0]
        )
        .groupBy("table_name", "key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def count_missing_values(model: SalesModel, tables: Sequence[Table]) -> DataFrame:
    """Count nulls and empty strings in every column, scanning each table once."""

    def profile_table(table: Table) -> DataFrame:
        column_exprs = (
            f"""named_struct(
                'table_name', '{table.name}', 'column_name', '{field.name}', 'row_count', count(*),
                'null_count', count(*) - count({field.name}),
                'empty_count', count_if({f"{field.name} = ''" if field.dataType == TEXT else "false"}))"""
            for field in table.schema
        )
        return model.table(table).selectExpr(
            f"inline(array({', '.join(column_exprs)}))"
        )

    return union_all(profile_table(table) for table in tables)


def enforce_constraints(
    new_rows: Mapping[Table, DataFrame],
    stored_rows: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Raise `ConstraintViolation` if `new_rows` contain a null, a duplicate primary key or an orphan foreign key.

    `stored_rows` are not validated, but their keys are used in the uniqueness and foreign key checks. Primary and
    foreign keys are aggregated into bitmaps, so all checks together cost one scan per table and one small shuffle.
    """
    stored_rows = stored_rows or {}
    tables = list(
        dict.fromkeys(
            [
                *new_rows,
                *stored_rows,
                *(parent for table in new_rows for parent in table.parents),
            ]
        )
    )
    key_roles = union_all(
        [
            _explode_key_roles(df, _new_row_key_roles(table), tables)
            for table, df in new_rows.items()
        ]
        + [
            _explode_key_roles(df, {table: str(_STORED)}, tables)
            for table, df in stored_rows.items()
        ]
    )
    if block := _find_first_violation(key_roles, bitmap_block_index("key")):
        in_block = (col("table_no") == block.table_no) & bitmap_block_index(
            "key"
        ).eqNullSafe(block.unit)
        violation = _find_first_violation(key_roles.filter(in_block), col("key"))
        table = tables[block.table_no]
        raise ConstraintViolation(
            f"{table.name}: {table.key} {violation.unit} {violation.fault}"
        )


def _new_row_key_roles(table: Table) -> dict[Table, str]:
    """Return SQL expressions for the roles of a new row's primary key and foreign keys."""
    has_null = " OR ".join(f"{column} IS NULL" for column in table.columns)
    return {
        table: f"if({has_null}, {_INCOMPLETE}, {_ADDED})",
        **dict.fromkeys(table.parents, str(_REFERRED)),
    }


def _explode_key_roles(
    df: DataFrame, roles: Mapping[Table, str], tables: list[Table]
) -> DataFrame:
    """Unpivot each row's key columns into (`table_no`, `key`, `role`) rows."""
    stack_args = ", ".join(
        f"{tables.index(table)}, {table.key}, {role}" for table, role in roles.items()
    )
    return df.selectExpr(f"stack({len(roles)}, {stack_args}) AS (table_no, key, role)")


def _find_first_violation(key_roles: DataFrame, group_key: Column) -> Row | None:
    """Return the first group that violates a constraint, if any. `group_key` is a block index or the key itself."""
    role, mask = col("role"), bit_mask("key")
    new_bits, stored_bits, referenced_bits = (
        bit_or(when(role == role_id, mask).otherwise(0))
        for role_id in (_ADDED, _STORED, _REFERRED)
    )
    reason = (
        when(bool_or(role == _INCOMPLETE), "has a missing value")
        .when(
            count_if(role == _ADDED)
            > bit_count(new_bits.bitwiseAND(bitwise_not(stored_bits))),
            "is repeated",
        )
        .when(
            referenced_bits.bitwiseAND(bitwise_not(new_bits.bitwiseOR(stored_bits)))
            != 0,
            "is referred to but absent",
        )
    )
    violations = (
        key_roles.groupBy("table_no", group_key.alias("unit"))
        .agg(reason.alias("fault"))
        .filter(isnotnull("fault"))
    )
    return violations.orderBy("table_no", "unit").first()
