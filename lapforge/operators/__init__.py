"""General DataFrame operators. None of them knows about racing."""
