"""Training-data operators: deduplication, filtering, mixing and tokenisation of documents."""
