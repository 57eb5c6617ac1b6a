"""Tests for jobs whose hashes and tokens have no fixed format but must match if and only if their inputs match."""

from itertools import pairwise

from tallyhouse.plans import audits, gold, sql
from tests.support import assert_same_rows, database, records, to_sorted_tuples


def assert_one_to_one(pairs) -> None:
    pairs = set(pairs)
    assert (
        len(pairs)
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs})
    )


def test_row_hashes_detect_changes_between_extracts(spark, data_dir):
    query = (
        "SELECT data_lote, id_conta, id_cliente, tipo_conta, saldo_atual FROM extracts"
    )
    extracts = {}
    for day, account, customer, account_type, balance in (
        database(data_dir).sql(sql.with_shared_definitions(query)).fetchall()
    ):
        extracts.setdefault(day, {})[account] = repr(
            (customer, account_type, 0.0 if balance == 0 else balance)
        )

    expected = {}
    for (_, previous), (day, current) in pairwise(
        [(None, {}), *sorted(extracts.items())]
    ):
        for account in previous | current:
            new = current.get(account)
            old = previous.get(account)
            status = (
                "new"
                if old is None
                else "missing" if new is None else "same" if new == old else "changed"
            )
            expected[day, account] = (status, new, old)
    rows = to_sorted_tuples(audits.row_hash_changes(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, status) for key, (status, *_) in expected.items()],
    )
    assert_one_to_one(
        pair
        for row in rows
        for pair in zip(row[3:], expected[row[:2]][1:], strict=True)
    )


def test_masked_customers_keep_totals_and_have_joinable_tokens(spark, data_dir):
    query = """
        SELECT id_cliente, segmento_cliente,
               nullif(regexp_extract(regexp_replace(cpf, '[^0-9]', '', 'g'), '^[0-9]{11}$'), '') AS digits,
               count(id_conta), coalesce(sum(balance), 0)::DOUBLE
        FROM current_customers LEFT JOIN current_accounts USING (id_cliente) GROUP BY ALL"""
    reference_rows = (
        database(data_dir).sql(sql.with_shared_definitions(query)).fetchall()
    )
    # These secrets are dummy test values.
    masked_df, other_secret_df = (
        gold.masked_customer_dimension(spark, data_dir, secret=secret)
        for secret in ("one", "other")
    )
    expected = [
        (*row[:2], row[2] and f"***.***.***-{row[2][-2:]}", *row[3:])
        for row in reference_rows
    ]
    assert_same_rows(masked_df.drop("cpf_token"), expected)

    tokens = {row["id_cliente"]: row["cpf_token"] for row in records(masked_df)}
    assert_one_to_one(
        [(None, None), *((row[2], tokens[row[0]]) for row in reference_rows)]
    )
    assert set(tokens.values()) & {
        row["cpf_token"] for row in records(other_secret_df)
    } <= {None}
