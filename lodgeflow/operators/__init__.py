"""Library operators: curation, metrics, integrity checks, governance and listing upkeep."""
