"""Data marts for dashboards and for analysts without access to personal data."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of
from tallyhouse.functions.identity import mask_tax_number, pseudonymise_tax_number
from tallyhouse.functions.money import is_valid_amount, to_money
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize

CUBE_DIMENSIONS = ("mes", "segmento_cliente", "canal_transacao", "tipo_conta")


def build_volume_cube(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build a cube of totals and exact distinct customer counts over month, segment, channel and account type.

    ``rolled_up`` is the grouping id: a bitmask with 8, 4, 2 and 1 for the respective rolled-up dimensions. Rows are
    pre-aggregated as far as each metric allows before the cube expands them.
    """
    with_account_type = lookup(
        transactions, accounts.select("id_conta", "tipo_conta"), ["id_conta"]
    )
    customer_totals = with_account_type.groupBy(
        "id_cliente",
        month_of("data_transacao").alias("mes"),
        "canal_transacao",
        "tipo_conta",
    ).agg(
        F.count("*").alias("n_transactions"), F.sum("valor_transacao").alias("volume")
    )
    customer_totals = materialize(
        lookup(
            customer_totals,
            customers.select("id_cliente", "segmento_cliente"),
            ["id_cliente"],
        )
    )

    sums = [F.sum(name).alias(name) for name in ("n_transactions", "volume")]
    base_totals = customer_totals.groupBy(*CUBE_DIMENSIONS).agg(*sums)
    totals = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("rolled_up"), *sums
    )
    return lookup(
        totals,
        _count_distinct_customers(customer_totals),
        ["rolled_up", *CUBE_DIMENSIONS],
    ).selectExpr(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "n_transactions",
        "zeroifnull(n_customers) AS n_customers",
        "volume"
    )


def _count_distinct_customers(customer_totals: DataFrame) -> DataFrame:
    """Compute ``n_customers`` for each cell of the cube.

    A customer's active months in a year are encoded as a bitmask. Each customer has only one segment,
    so counts are additive across segments.
    """
    customer_columns = ["id_cliente", "segmento_cliente"]
    dimensions = ["year", "canal_transacao", "tipo_conta"]
    grouping_sets = [
        [*customer_columns, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    active_months = (
        customer_totals.where("id_cliente IS NOT NULL")
        .withColumn("year", F.year("mes"))
        .groupBy(*customer_columns, *dimensions)
        .agg(F.expr("bit_or(shiftleft(1, month(mes))) AS months"))
        .groupingSets(grouping_sets, "id_cliente", "year", *CUBE_DIMENSIONS[1:])
        .agg(F.grouping_id().alias("rolled_up"), F.bit_or("months").alias("months"))
    )
    segment_counts = (
        active_months.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .where("if(year IS NULL, month = 1, bit_get(months, month) = 1)")
        .groupBy("rolled_up", "month", "segmento_cliente", *dimensions)
        .count()
    )
    segment_rollup_expr = "stack(2, rolled_up, segmento_cliente, rolled_up + 4, NULL) AS (rolled_up, segmento_cliente)"
    return (
        segment_counts.selectExpr(
            segment_rollup_expr,
            "make_date(year, month, 1) AS mes",
            *dimensions[1:],
            "count"
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(F.sum("count").alias("n_customers"))
    )


def mask_customers(customers: DataFrame, accounts: DataFrame, secret: str) -> DataFrame:
    """Return current customers with their account totals, replacing personal data with a masked value and a pseudonym.

    The key derived from ``secret`` appears in the query plan, so treat the job's event logs as equally sensitive.
    """
    account_totals = accounts.groupBy("id_cliente").agg(
        F.count("*").alias("n_accounts"),
        F.sum(F.when(is_valid_amount("saldo_atual"), to_money("saldo_atual"))).alias(
            "total_balance"
        ),
    )
    masked = customers.select(
        "id_cliente",
        "segmento_cliente",
        mask_tax_number("cpf").alias("cpf_masked"),
        pseudonymise_tax_number("cpf", secret).alias("cpf_token"),
    )
    return masked.join(account_totals, "id_cliente", "left").fillna(
        0, ["n_accounts", "total_balance"]
    )
