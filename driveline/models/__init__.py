"""Lifetime regressors on Spark MLlib: encoding, candidates, bagging and stacking."""
