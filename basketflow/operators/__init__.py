"""Distributed operators Spark has no single built-in for.

ranking (global row numbers without a one-partition window), classification
(ROC-AUC, average precision, deciles, top-k), sampling (reproducible
stratified split) and holt_winters (grid-fitted exponential smoothing per
weekly series).
"""
