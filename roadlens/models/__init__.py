"""Statistical and predictive models. Rows stay on the executors; only aggregates and coefficients are collected."""
