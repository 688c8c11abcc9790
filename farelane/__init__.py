"""Spark warehouse, analytics and machine learning jobs for a ride service and its music service.

``functions`` contains column expressions, ``operators`` generic DataFrame operators, ``sources``
readers and writers, and ``ml`` the models. ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
