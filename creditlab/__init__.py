"""creditlab: credit-risk features, delinquency models and monitoring jobs on Apache Spark.

Subpackages:

* ``sources``: reading delivered borrower files and loan applications;
* ``functions``: column operators and the 80 credit features;
* ``operators``: split, rates, profiles, statistics and distributed ranking;
* ``plans``: the jobs (reports, training, scoring, monitoring);
* ``streaming``: Structured Streaming ingestion, de-duplication and scoring.
"""

__version__ = "0.1.0"
