"""schemefit: match free-text personal profiles to a catalog of public schemes on Spark.

The library is a set of DataFrame -> DataFrame functions grouped by concern:

* ``sources``    reading and writing tables, CSV catalog exports and payload copies;
* ``functions``  column expressions shared by many jobs (missing tokens, tokens, time buckets,
                 vector checks, prompt and report text);
* ``operators``  relational building blocks (catalog versions, request cleaning, vector
                 validation, exact and approximate nearest neighbours, similarity, clustering,
                 embedding and generation);
* ``plans``      end-to-end batch jobs (ingest, index, match, analytics);
* ``streaming``  Structured Streaming versions of the jobs that run on arriving data.
"""

__version__ = "0.1.0"
