"""widen: turn normalised entity, annotation, bridge and link tables into wide,
search-ready datasets with the Spark DataFrame API.

Subpackages:

* ``sources``   - table catalogue, prefixed Parquet and ranged JDBC reads, dataset sinks.
* ``operators`` - generic building blocks: prefixing, display projection, left/full/bridge
  joins with skew handling, set roll-ups, caps and cell previews, connected components,
  sketches.
* ``functions`` - column expressions (text normalisation, list splitting, sorted sets).
* ``plans``     - the gene catalogue datasets and reports composed from the operators.
* ``streaming`` - Structured Streaming versions of the roll-ups and enrichments.
"""

__all__ = ["session"]
