"""Training-data operators: deduplication, filtering, mixing, extraction and tokenisation of documents."""
