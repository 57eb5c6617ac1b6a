"""The bank's business thresholds and data quality rules, used as job defaults."""

# The only inflow transaction type; all other types are outflows.
CREDIT = "CREDITO"

# Transaction type for an outflow to another account, recorded as the counterparty.
TRANSFER = "TRANSFERENCIA"

# Amounts strictly above these thresholds count as high-value and trigger a compliance alert, respectively.
HIGH_VALUE_THRESHOLD = 10_000
ALERT_AMOUNT = 50_000

# An amount is anomalous when it exceeds this multiple of the customer's mean. A running mean is
# only used once it covers at least MIN_HISTORY transactions.
ANOMALY_FACTOR = 3
MIN_HISTORY = 5

# A customer is inactive after more than this many days without a transaction.
INACTIVE_DAYS = 90

# Transactions less than this many minutes apart count as rapid.
RAPID_MINUTES = 10

# Data quality rules per feed, mapping each rejection reason to a SQL predicate that is true for invalid rows.
TRANSACTION_RULES = {
    "id_nulo": "id_transacao IS NULL",
    "data_nula": "data_transacao IS NULL",
    "valor_invalido": "valor_transacao <= 0",
    "valor_ilegivel": "valor_transacao IS NULL OR isnan(valor_transacao) OR valor_transacao >= 1e12",
}
CUSTOMER_RULES = {"id_nulo": "id_cliente IS NULL", "cpf_nulo": "cpf IS NULL"}
ACCOUNT_RULES = {"id_nulo": "id_conta IS NULL"}
FEED_RULES = {
    "transacoes": TRANSACTION_RULES,
    "clientes": CUSTOMER_RULES,
    "contas": ACCOUNT_RULES,
}

# Transaction rules for a ledger that records reversals as negative amounts.
RULES_WITH_REVERSALS = {
    **TRANSACTION_RULES,
    "valor_invalido": "valor_transacao = 0 OR valor_transacao <= -1e12",
}
