"""Reports, audits and fraud analytics, implemented as DataFrame transformations.

``transactions`` always means trusted transactions: one row per id, with a timestamp and an amount in exact
cents, as in the silver and fact tables. Several functions scan this input more than once, so prefer
passing a materialized table.

Plain window functions are used only after aggregating to one row per key and day or month, so the date range
bounds the partition size. Windows over individual transactions use ``operators.ordered``.
"""
