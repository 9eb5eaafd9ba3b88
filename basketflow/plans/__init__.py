"""Query plans, one module per layer.

warehouse (staging, marts, metrics and the build), health, funnel, forecast,
churn and churn_model, experiment, customers, and jobs (checks, ad-hoc SQL,
the full analytics run).  Every query has a DataFrame-level function and a
``(spark, raw_dir)`` entry point.
"""
