"""farebox: passenger-load and customer-behaviour analytics on Spark DataFrames.

Two families of jobs live here:

* the transit load model, which assigns origin-destination demand to a
  versioned route network and reports boardings, on-board load and
  volume over capacity per segment (``farebox.operators`` and
  ``farebox.plans.transit``);
* customer-behaviour analytics over clinic appointments and retail invoices
  (``farebox.plans.behaviour``).

Every operator is a ``DataFrame -> DataFrame`` transformation built on the
public PySpark API, so Catalyst plans, prunes and pushes filters down.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
