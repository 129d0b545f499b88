"""Operations for preparing language-model training data: quality, duplicates, personal data, tokens, packing."""
