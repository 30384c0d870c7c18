"""Operations on text corpora for model training: scoring, filtering, de-duplication, mixing, packing and storage."""
