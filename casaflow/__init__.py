"""casaflow: Spark jobs for scraped property listings.

The package turns stored crawl pages and weekly snapshot files into typed,
cleaned and ranked listing tables. Every job is a plain DataFrame
transformation, so Catalyst plans it and Spark distributes it.

Layout:

* ``functions`` -- Column expressions (text, numbers, dates, prices).
* ``sources`` -- readers and writers: typed histories, stored pages, the
  HTML field extractor.
* ``operators`` -- reusable DataFrame -> DataFrame steps (cleaning,
  statistics, ranking, history, duplicate detection, reshaping).
* ``plans`` -- end-to-end jobs taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
