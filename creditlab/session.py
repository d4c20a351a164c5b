"""Session settings the jobs are tuned for.

``RECOMMENDED_CONF`` is applied when building a session (``builder``); the jobs
also run on any other session, only slower.

* ``spark.sql.codegen.hugeMethodLimit=8000``: the feature projection (parse,
  clean and 80 features of a row) generates one large method; above 8000
  bytes of bytecode the JVM never JIT-compiles a method, so such plans are
  better run with per-expression generated code, about three times faster
  here.  Smaller plans keep whole-stage code generation.
* Adaptive execution with partition coalescing and skew-join splitting, so
  shuffle partition counts follow the data and a hot key does not stall one
  task.
* UTC session time zone: every date in the reports is a UTC calendar date.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.codegen.hugeMethodLimit": "8000",  # see fit_generated_code_for_jit
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "creditlab", conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings, overridable by ``conf``."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(key, value)
    return b


SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"
JIT_FRIENDLY_HUGE_METHOD_LIMIT = "8000"


def fit_generated_code_for_jit(spark: SparkSession) -> None:
    """Lower the whole-stage code size limit to what the JVM still compiles.

    Only changes a session still at Spark's default limit; a value the user
    set is kept.  Plans whose generated method stays small are unaffected.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, SPARK_DEFAULT_HUGE_METHOD_LIMIT) == SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, JIT_FRIENDLY_HUGE_METHOD_LIMIT)
