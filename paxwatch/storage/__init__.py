"""Storage for jobs: shared scratch space, CSV exports and incrementally updated tables."""
