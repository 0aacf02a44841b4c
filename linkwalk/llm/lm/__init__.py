"""Language-model scoring: a causal self-attention model on subwords, and a word-count baseline."""
