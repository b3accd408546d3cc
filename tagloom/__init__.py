"""tagloom: rule-driven structuring of short text messages, and reports on it, on Spark.

Subpackages: ``functions`` (regex dialect, derived columns), ``sources`` (tables, rule
packs, sinks), ``operators`` (rule, keyword, geography, sampling, annotation operators),
``plans`` (the jobs and reports) and ``streaming`` (incremental versions of the jobs).
"""

__version__ = "0.1.0"
