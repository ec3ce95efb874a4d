"""Business metrics computed from cleaned customers and orders.

Most derive from two order aggregates: one row per buyer (``buyers.buyer_totals``) and one row per month
(``trends.monthly_trends``). Orders are always aggregated by buyer before joining to customers, so a hot
key, such as a mobile number with a third of all orders, does not skew the join.
"""
