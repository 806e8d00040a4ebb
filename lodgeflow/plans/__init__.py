"""Named jobs and multi-stage loads that compose the operators over stored tables."""
