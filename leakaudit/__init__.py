"""leakaudit: a PySpark revenue-leakage audit for subscription businesses.

Jobs live in ``leakaudit.plans.jobs`` (read-only reports) and
``leakaudit.plans.runs`` (jobs that plant, publish or export); each takes a
SparkSession and a folder of source tables and returns a DataFrame.
"""

__version__ = "0.1.0"
