"""Training-data operators: deduplication, filtering, counting, packing and rendering of text."""
