"""farebox: batch and streaming trip analytics on Spark.

Staged taxi trips and landed trip files move through bronze (raw snapshot
with lineage), silver (typed, deduplicated, validated, zone-enriched) and
gold (report tables).  Every step is a DataFrame -> DataFrame operator made
of built-in Spark expressions, so Catalyst plans the whole chain.
"""

__all__ = ["schemas"]
