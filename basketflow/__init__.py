"""basketflow: batch commerce analytics on Apache Spark.

Five raw shop tables (users, products, shop_orders, order_items, web_events)
become typed staging tables, order/customer/product/session marts and shared
metric tables; five analysis layers (health, funnel, demand forecast, churn,
experiment readout) run on top as DataFrame-in, DataFrame-out plans.
"""

__version__ = "0.1.0"
