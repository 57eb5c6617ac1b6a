SELECT fact.*, seq FROM fact JOIN trusted USING (id_transacao)
