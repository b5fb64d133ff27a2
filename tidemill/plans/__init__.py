"""Physical plan utilities: partition sizing, skew handling, lineage truncation and iteration."""
