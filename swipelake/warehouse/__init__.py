"""Curated tables: typed, deduplicated, incrementally loaded, versioned and masked."""
