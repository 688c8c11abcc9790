"""Models and evaluation metrics, computed on the cluster with MLlib or from aggregates.

Where it yields the same model, rows are deduplicated before fitting and weighted by their counts.
The large input table is then scanned once, not once per iteration and hyperparameter setting.
"""
