"""Operators for preparing training corpora: deduplication, filtering, redaction, packing, archives."""
