"""Profile raw tables and evaluate the configured data quality rules against them."""

from collections.abc import Callable, Mapping
from functools import cache, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.hashing import canonical
from tallyhouse.functions.parsing import is_blank, is_json_object, json_type
from tallyhouse.operators.quality import (
    SPARK_ERRORS,
    Rules,
    breaks,
    is_row_condition,
    passes,
)
from tallyhouse.session import checkpoint, map_concurrently

# Batch size for fetching and evaluating rules, since each rule adds expressions to the query.
RULES_PER_PASS = 200

# Target number of cells per task when counting values, which bounds each task's hash table.
CELLS_PER_TASK = 2_000_000


def profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and maximum length for strings."""
    fields = list(rows.schema)
    frequencies = value_counts(rows)
    placeholders = rows.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    position = F.col("position")
    is_string = F.lit([isinstance(field.dataType, StringType) for field in fields])[
        position
    ]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        frequencies.union(placeholders)
        .groupBy(position)
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(rows.columns)[position].alias("column_name"),
            F.sum("n").alias("n_rows"),
            count_rows_where(F.isnull("value")).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.when(is_string, count_rows_where(is_blank("value"))).alias("n_blank"),
            F.when(is_string, F.max(F.length("value")))
            .cast("long")
            .alias("max_length"),
        )
        .drop("position")
    )


def value_counts(rows: DataFrame) -> DataFrame:
    """Count occurrences of each ``value``, cast to string, per column ``position``.

    Triggers an eager row count to scale the number of tasks with the number of cells. Aggregation runs in two stages:
    values are first counted within each partition, to avoid skew from frequent values, and the partial counts are
    then summed by value.
    """
    n_tasks = rows.count() * len(rows.columns) // CELLS_PER_TASK + 1
    n_tasks = max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    renamed = rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))
    values = F.array(*(canonical(field).cast("string") for field in renamed.schema))
    partition_id = F.pmod(F.hash(values), F.lit(n_tasks))
    partitioned = renamed.withColumn("part", partition_id).repartitionById(
        n_tasks, F.col("part")
    )
    grouped = partitioned.select(
        "part", F.posexplode(values).alias("position", "value")
    ).groupBy("part", "position", "value")
    partial_counts = grouped.count().repartition(n_tasks, "position", "value")
    return partial_counts.groupBy("position", "value").agg(F.sum("count").alias("n"))


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with the first and last batch date seen."""
    messages = lines.where(is_json_object("linha")).select(
        "data_lote", F.try_parse_json("linha").alias("message")
    )
    fields = lines.sparkSession.tvf.variant_explode(F.col("message").outer())
    return (
        messages.lateralJoin(fields)
        .groupBy(
            F.col("key").alias("member"), json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.min("data_lote").alias("first_delivery"),
            F.max("data_lote").alias("last_delivery"),
        )
    )


def count_rule_violations(table_name: str, rows: DataFrame, rules: Rules) -> DataFrame:
    """Count, in a single scan, the rows that violate each rule and the rows that violate only that rule."""

    def build_rule_metrics(rule: str) -> Column:
        other_rules = {
            name: condition for name, condition in rules.items() if name != rule
        }
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("n_rows"),
            F.count_if(breaks(rules[rule])).alias("n_failed"),
            F.count_if(breaks(rules[rule]) & passes(other_rules)).alias(
                "n_failed_alone"
            ),
        )

    return rows.agg(F.array(*map(build_rule_metrics, rules)).alias("counts")).select(
        F.inline("counts")
    )


def evaluate_configured_rules(
    rules: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows that fail or evaluate to null for each active rule. Rules that cannot run are marked ``broken``."""
    active_rules = rules.where("ativa")

    def evaluate_table(table_name: str) -> list[DataFrame]:
        rows, counts = tables[table_name], []
        table_rules = (
            active_rules.where(F.col("tabela") == table_name)
            .select("id_regra", "expressao")
            .toLocalIterator()
        )
        require_readable = cache(
            lambda: rows.write.format("noop").mode("overwrite").save()
        )
        while batch := list(islice(table_rules, RULES_PER_PASS)):
            rule_ids = {}
            for rule in batch:
                rule_ids.setdefault(rule.expressao, []).append(rule.id_regra)
            valid_conditions = [
                (expr, rule_ids[expr])
                for expr in rule_ids
                if is_row_condition(rows, expr)
            ]
            counts += (
                _evaluate_conditions(rows, valid_conditions, require_readable)
                if valid_conditions
                else []
            )
        return counts

    table_counts = map_concurrently(rules.sparkSession, tables, evaluate_table).values()
    empty_counts = active_rules.selectExpr(
        "id_regra", "0L AS n_rows", "0L AS n_failed", "0L AS n_unknown"
    ).limit(0)
    counts = reduce(
        DataFrame.union, (df for dfs in table_counts for df in dfs), empty_counts
    )
    status = F.when(F.isnull("n_rows"), "broken").otherwise("ok").alias("status")
    results = active_rules.join(counts, "id_regra", "left")
    return results.select(
        "id_regra", "tabela", "nome_regra", status, "n_rows", "n_failed", "n_unknown"
    )


def _evaluate_conditions(
    rows: DataFrame,
    conditions: list[tuple[str, list[int]]],
    require_readable: Callable[[], None],
) -> list[DataFrame]:
    """Compute counts per rule id for all conditions in one scan, bisecting on error to isolate failing conditions.

    An error is attributed to the conditions only if the table can be read without them.
    """
    metrics = [
        F.struct(
            F.expr(
                f"CAST(array({', '.join(map(str, rule_ids))}) AS array<bigint>)"
            ).alias("ids"),
            F.count("*").alias("n_rows"),
            F.count_if(F.expr(condition)).alias("n_failed"),
            F.count_if(F.expr(condition).isNull()).alias("n_unknown"),
        )
        for condition, rule_ids in conditions
    ]
    try:
        counts = rows.agg(F.array(*metrics).alias("counts")).select(F.inline("counts"))
        return [
            checkpoint(
                counts.selectExpr(
                    "explode(ids) AS id_regra", "n_rows", "n_failed", "n_unknown"
                )
            )
        ]
    except SPARK_ERRORS:
        require_readable()
    mid = len(conditions) // 2
    halves = (conditions[:mid], conditions[mid:]) if mid else ()
    return [
        counts
        for half in halves
        for counts in _evaluate_conditions(rows, half, require_readable)
    ]
