"""starfold: star-schema fact building, landing and loading on Spark DataFrames.

Feeds are described as data (:mod:`starfold.spec`, :mod:`starfold.plans.feeds`);
operators live in :mod:`starfold.operators`, scans in :mod:`starfold.sources`,
column functions in :mod:`starfold.functions`, end-to-end jobs and reports in
:mod:`starfold.plans` and continuous jobs in :mod:`starfold.streaming`.
"""

__version__ = "0.1.0"
