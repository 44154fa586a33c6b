"""Spark-native analytics for laboratory mouse colony records.

The package turns raw colony worksheets, breeding manifests, genotyping plate
workbooks and status edits into cleaned tables and reports.  Every operator is
a lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scans and
plans partial aggregation before each shuffle.

Layout:

* ``vivarium.functions``  column expressions (tags, dates, status, plates, genotypes, lineages)
* ``vivarium.sources``    table loaders, delimited files, manifests, workbooks, writers
* ``vivarium.operators``  table-level operators (cleaning, reports, breeding, plates, history, updates)
* ``vivarium.streaming``  incremental jobs over arriving manifests and status edits
* ``vivarium.plans``      named queries over a data folder and the runnable jobs
"""

__version__ = "0.1.0"
