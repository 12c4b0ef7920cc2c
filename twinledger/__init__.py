"""twinledger: reconcile two record sets that should describe the same business events.

The library lands raw feeds with lineage, standardises keys, dates, money and codes,
pairs the two sides on a business key, labels every pair or unpaired row with an
outcome and reduces the result to counts and a match rate. Every step is a plain
``DataFrame -> DataFrame`` function, so callers compose them with ``df.transform``
or run the layered bronze, silver and gold jobs in :mod:`twinledger.plans`.
"""

from twinledger.operators.reconcile import ReconSpec, reconcile
from twinledger.operators.summary import summarize

__all__ = ["ReconSpec", "reconcile", "summarize"]
