"""placeyard: Spark jobs that turn raw business-listing data into clean place tables.

The package is organised by role:

* ``sources``   -- readers and writers: landed inputs, the raw JSON zone and the curated table store.
* ``functions`` -- column-level transformations (text normalisation, keys, casts, slugs).
* ``operators`` -- DataFrame -> DataFrame building blocks (flattening, de-duplication,
  incremental anti joins, id assignment, matching, budgets, HTML extraction, reads).
* ``plans``     -- end-to-end jobs and named reports composed from the operators.
* ``streaming`` -- Structured Streaming variants of the loaders and counters.
"""

__version__ = "0.1.0"
