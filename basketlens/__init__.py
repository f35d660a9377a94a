"""basketlens: customer, product and review analytics for an online shop, on Spark.

The package turns six raw shop tables (users, orders, order lines, products,
reviews and site events) into sales KPIs, RFM segments, lifetime value, churn
risk, product health, review sentiment with aspects and complaints,
recommendations, conversion funnels and a short feed of business findings.

Layout:

- ``sources``: declared schemas, loaders, the warehouse writer and SQL runner.
- ``functions``: column expressions and small statistics shared by operators.
- ``operators``: ``DataFrame -> DataFrame`` business computations.
- ``plans``: whole jobs (the warehouse build, model store, named reports).
- ``streaming``: the streaming review analysis.
"""

__version__ = "0.1.0"
