"""lapforge: Spark jobs that turn a nested JSON racing feed into clean, tested tables.

Layers:

* ``sources``   - landing tables stored as one directory per ingest load, a
  versioned table store for bronze/silver/gold, request planning and fetching.
* ``operators`` - general DataFrame operators (spec-driven JSON shredding, typed
  cleaning, keyed replacement, type-2 history, schema drift, quality checks).
* ``functions`` - Column expressions shared by the operators (cleaning, lenient
  casts, lap-time parsing).
* ``plans``     - the racing model built from those operators: landing specs,
  silver and gold models, reports and the warehouse build.
* ``streaming`` - Structured Streaming versions of the landing and monitoring jobs.
"""

__version__ = "0.1.0"
