"""ragloom: Spark jobs for the data behind a documentation assistant.

The package turns crawled sitemaps and pages into token-bounded chunks and a
vector index, flattens exported agent traces, curates a golden evaluation set
from human reviews, scores tool use and retrieval, and rebuilds agent message
histories. Every operator is a ``DataFrame -> DataFrame`` function whose work
runs on Spark executors; fetchers, embedders, models and judges are supplied
by the caller.

Layout:

* ``sources``    reading tables, sitemaps, page fetching, article extraction,
                 and the versioned table store used by the jobs.
* ``functions``  column expressions and small per-row helpers (text, JSON
                 payloads, HTML), plus the pluggable embedder and judges.
* ``operators``  the relational operators, one module per family.
* ``plans``      whole jobs: each reads a folder of tables and composes the
                 operators, writing results where the job calls for it.
* ``streaming``  Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
