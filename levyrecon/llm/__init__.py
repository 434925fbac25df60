"""Operations on text corpora for training data: fingerprints, deduplication, filters, tokens, archives."""
