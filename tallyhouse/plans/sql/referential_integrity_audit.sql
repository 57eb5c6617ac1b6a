SELECT id_transacao, t.id_cliente, t.id_conta, a.id_cliente AS holder_id, amount::DOUBLE AS valor_transacao,
       list_filter([CASE WHEN t.id_cliente IS NULL THEN 'customer_null' WHEN c.seq IS NULL THEN 'customer_unknown' END,
                    CASE WHEN t.id_conta IS NULL THEN 'account_null' WHEN a.seq IS NULL THEN 'account_unknown' END,
                    CASE WHEN t.id_cliente <> a.id_cliente THEN 'holder_mismatch' END],
                   lambda finding: finding IS NOT NULL) AS findings
FROM trusted t
LEFT JOIN current_customers c ON c.id_cliente = t.id_cliente
LEFT JOIN current_accounts a ON a.id_conta = t.id_conta
WHERE len(findings) > 0
