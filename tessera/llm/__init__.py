"""Text-corpus operators: near-copies, fingerprints, tokens, classifiers, packing, search and scoring."""
