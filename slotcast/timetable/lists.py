"""Aggregate each slot's modules and lecturers into comma-separated strings.

If any of a slot's entries has ``slot_total > 1``, the list contains the values of those entries,
right-trimmed and sorted case-insensitively. Duplicates and empty strings are kept; nulls are
dropped. Otherwise the list is the first value in that order, untrimmed, or missing if any value
is null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lower,
    rtrim,
    size,
    sort_array,
    substring,
    when,
)

from slotcast.functions.naming import NO_LECTURER, NO_MODULE
from slotcast.functions.text import (
    LIST_SEPARATOR,
    MAX_LIST_LENGTH,
    name_key_or_null,
    fill_null,
    render_list,
)
from slotcast.operators.ordering import first_per_group, top_per_group
from slotcast.sources.schemas import BY_SLOT, SLOT_KEY
from slotcast.timetable.model import normalize_slot_rows

# Maps each list column to its source column and the placeholder used when the list is missing.
_LIST_COLUMN_SPECS = {
    "module_ids": ("module_id", NO_MODULE),
    "lecturer_ids": ("lecturer_id", NO_LECTURER),
}

# Even an empty value adds a separator, so values beyond this limit are always truncated.
_MAX_VISIBLE_VALUES = MAX_LIST_LENGTH // len(LIST_SEPARATOR) + 1


def build_slot_lists(entries: DataFrame) -> DataFrame:
    """Build ``module_ids`` and ``lecturer_ids`` for each slot with entries, in a single scan.

    Both lists and the downstream join share one shuffle by slot. Values are sorted within those
    partitions, and only the ones that can survive truncation are collected in memory.
    """
    stack_args = ", ".join(
        f"'{name}', {column}" for name, (column, _) in _LIST_COLUMN_SPECS.items()
    )
    repartitioned = _select_slot_values(
        entries, *(column for column, _ in _LIST_COLUMN_SPECS.values())
    ).repartition(*BY_SLOT)
    unpivoted = repartitioned.selectExpr(
        "*", f"stack({len(_LIST_COLUMN_SPECS)}, {stack_args}) AS (kind, value)"
    )
    agg_exprs = (
        fill_null(F.max(when(col("kind") == name, col("text"))), placeholder).alias(
            name
        )
        for name, (_, placeholder) in _LIST_COLUMN_SPECS.items()
    )
    # Use a sort-merge join, not a broadcast: the lists grow with the timetable and are sorted by slot.
    return (
        _concat_list_values(unpivoted, [*BY_SLOT, "kind"])
        .groupBy(*BY_SLOT)
        .agg(*agg_exprs)
        .hint("merge")
    )


def get_slot_lecturers(entries: DataFrame) -> DataFrame:
    """Return each slot's untruncated lecturer list, with one ``lecturer_ids`` value per row."""
    return _get_list_values(entries, "lecturer_id").withColumnRenamed(
        "value", "lecturer_ids"
    )


def get_slot_modules(entries: DataFrame) -> DataFrame:
    """Return each slot's untruncated module list, with one ``module_ids`` value per row."""
    return _get_list_values(entries, "module_id").withColumnRenamed(
        "value", "module_ids"
    )


def get_slot_logins(entries: DataFrame) -> DataFrame:
    """Return the distinct ``login`` values across all entries of each slot."""
    logins = normalize_slot_rows(entries).select(
        *SLOT_KEY, name_key_or_null("lecturer_id").alias("login")
    )
    return logins.filter("login IS NOT NULL").distinct()


def register_list_functions(entries: DataFrame) -> None:
    """Register the SQL UDFs ``all_modules(slot_id, set_id)`` and ``all_lecturers(slot_id, set_id)``.

    Spark rewrites each call as a join against all slot lists instead of a per-row subquery.
    """
    for function_name, list_column in (
        ("all_modules", "module_ids"),
        ("all_lecturers", "lecturer_ids"),
    ):
        column, placeholder = _LIST_COLUMN_SPECS[list_column]
        slot_lists = _concat_list_values(
            _select_slot_values(entries, f"{column} AS value"), BY_SLOT
        ).hint("merge")
        slot_lists.toDF("list_slot", "list_set", "list").createOrReplaceTempView(
            f"{function_name}_by_slot"
        )
        entries.sparkSession.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(slot_id BIGINT, set_id STRING)
            RETURNS STRING
            RETURN coalesce(
                (SELECT max(list) FROM {function_name}_by_slot
                 WHERE list_slot = slot_id AND list_set = upper(rtrim(set_id))),
                '{placeholder}')
        """)


def _select_slot_values(entries: DataFrame, *value_exprs: str) -> DataFrame:
    is_multi = "coalesce(slot_total > 1, false) AS is_multi"
    return normalize_slot_rows(entries).selectExpr(*SLOT_KEY, is_multi, *value_exprs)


def _get_list_values(entries: DataFrame, column: str) -> DataFrame:
    slot_values = _select_slot_values(entries, f"{column} AS value")
    single_values = first_per_group(slot_values, BY_SLOT, _build_list_order()).filter(
        "NOT is_multi"
    )
    list_values = (
        slot_values.filter("is_multi")
        .unionByName(single_values)
        .filter("value IS NOT NULL")
    )
    return list_values.select(*SLOT_KEY, "value")


def _build_list_order() -> list[Column]:
    """Build the sort order: multi-entry values (nulls last), then single values (nulls first)."""
    null_order = expr("is_multi = (value IS NULL)")
    return [desc("is_multi"), null_order, lower(rtrim("value")), col("value")]


def _concat_list_values(slot_values: DataFrame, group_key: list[str]) -> DataFrame:
    """Concatenate each group's values into ``text``, which is null if the list is missing."""
    top_values = top_per_group(
        slot_values, group_key, _build_list_order(), _MAX_VISIBLE_VALUES
    )
    item = expr(
        "IF(is_multi AND value IS NOT NULL, struct(rank, rtrim(value) AS text), NULL)"
    )
    with_items = top_values.withColumn(
        "items", collect_list(item).over(Window.partitionBy(*group_key))
    )
    text = when(size("items") > 0, render_list(sort_array("items")["text"])).otherwise(
        substring("value", 1, MAX_LIST_LENGTH)
    )
    return with_items.filter("rank = 1").select(*group_key, text.alias("text"))
