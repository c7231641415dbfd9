"""Text-corpus operators for building language-model training data."""
