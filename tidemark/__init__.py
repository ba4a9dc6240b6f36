"""tidemark: Spark-native ingest, cleaning, enrichment and reporting for
community post extracts, customer exports and device event logs.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built on the public DataFrame, SQL and Structured Streaming APIs,
so Catalyst plans, prunes and distributes the work.  Jobs take their input
and output locations as arguments.
"""

__version__ = "0.1.0"
