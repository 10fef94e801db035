"""Operators for preparing text corpora: cleaning, deduplication, mixing, packing
and vector search. Each module states its operator, its method and the result for
nulls, empty texts, ties and repeated rows."""
