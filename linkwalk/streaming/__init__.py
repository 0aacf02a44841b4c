"""Update stored graphs, degrees and rankings from streams with exactly-once semantics."""
