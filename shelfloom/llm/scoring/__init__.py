"""Score documents by their likelihood under a language model trained on the corpus."""
