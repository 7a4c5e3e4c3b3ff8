"""furrow: change-data-capture, curation and erasure jobs for farm-data lakes on Spark.

Raw event envelopes become latest-state tables, curated warehouse tables and
audited loads; document exports become relational tables; user deletions
cascade through every layer and are verified. Every step is a DataFrame
function, so Catalyst plans the whole job and the work scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
