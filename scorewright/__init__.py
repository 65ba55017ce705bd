"""scorewright: credit scorecards built as Spark jobs.

The package turns raw credit-application tables into a scorecard: it rolls
applicant history up into features, samples and splits applicants, learns
supervised bins, encodes them as weight of evidence, selects features by
information value, correlation and significance, fits a logistic model and
reports AUC, Gini, per-class metrics and a points table.

Layout:

* ``sources``   reading tables, CSV ingest, sinks and stored model state
* ``functions`` column expressions and small exact helpers shared by operators
* ``operators`` DataFrame-to-DataFrame building blocks (rollups, binning, ...)
* ``plans``     the data-processing, feature-engineering and modelling runs,
                plus one job per report, each taking ``(spark, tables_dir)``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

from pyspark import cloudpickle as _cloudpickle

from scorewright.params import ScorecardParams

# Grouped pandas functions (tree pre-binning, optimal binning) are shipped to
# Python workers by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__all__ = ["ScorecardParams"]
