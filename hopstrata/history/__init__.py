"""Change tracking across directory snapshots, and incrementally maintained tables."""
