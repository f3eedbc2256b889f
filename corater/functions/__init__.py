"""Column-level building blocks: parsing, formatting and text cleaning."""

__all__ = [
]
