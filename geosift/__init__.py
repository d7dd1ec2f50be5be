"""geosift: address geocoding by fuzzy record linkage, written as Spark DataFrame jobs.

The library cleans and tokenises free-text addresses, links them to known places through
similarity joins (Jaccard, containment, token-set and partial fuzzy ratios, substring and
character-bigram TF-IDF), classifies places, profiles key lists and address history, reads
landed files and stored web pages, and follows a processing task log in batch or as a stream.

Layout:
    functions/  column expressions and small per-value helpers (cleaning, token lists, fuzzy ratios)
    operators/  DataFrame -> DataFrame building blocks (candidates, scores, matchers, profiles)
    sources/    readers and writers (CSV, workbooks, SQLite, HTML pages, Parquet layouts)
    streaming/  the live task-board stream
    plans/      end-to-end jobs over a folder of tables, one function per job
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (pandas UDFs, mapInPandas callbacks, the SQLite data
# source) are shipped with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
