"""riskframe: explainable insurance risk analytics as Spark DataFrame jobs.

The library cleans and profiles a labelled portfolio of policyholders, runs
hypothesis tests and collinearity checks, trains and compares classifiers with
Spark MLlib, chooses a decision threshold by the cost of errors, scores and
explains every customer, and answers portfolio questions from computed facts.

Every operator takes and returns a DataFrame; the jobs in ``riskframe.plans``
read the input tables from a directory and wire the operators together.
"""

__version__ = "0.1.0"
