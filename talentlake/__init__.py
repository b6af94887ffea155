"""Job-market skill analytics on Spark.

Landed job postings flow from crawl responses to raw JSON envelopes, into an
append-only bronze history, through a deduplicated and flattened silver table,
skill tagging, and demand marts, with data-quality checks, SQL views and
skill recommendations for many users at once.

Modules:

* ``talentlake.functions`` – ``Column -> Column`` building blocks (JSON fields,
  HTML cleaning, skill lists, percentages, instants).
* ``talentlake.sources`` – scans and sinks: table folders, the skill
  dictionary, crawl responses, envelope files, bronze, versioned tables.
* ``talentlake.operators`` – ``DataFrame -> DataFrame`` transformations:
  silver refresh, tagging, marts, salary, history, quality, recommendations,
  association measures, sketches, graph measures, near-duplicates and models.
* ``talentlake.plans`` – whole jobs over a folder of tables: one function per
  named query, the daily refresh, the mart rebuild and the SQL views.
* ``talentlake.streaming`` – Structured Streaming versions of ingestion,
  deduplication and the silver/mart refresh.
"""

__version__ = "0.1.0"
