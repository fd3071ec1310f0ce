"""logpolicy: offline contextual-bandit analytics on Spark.

The library turns logged decisions (context, action taken, outcome) into
candidate tables and action-dependent-feature (ADF) text, estimates logging
propensities, fits doubly robust policies and scores them with
inverse-propensity reports.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

from logpolicy.spec import ACTIONS, LogSpec, DEFAULT_SPEC

__all__ = ["ACTIONS", "LogSpec", "DEFAULT_SPEC"]
