"""Scorers with ``fit(train) -> model DataFrame`` and ``score(model, rows) -> rows + prediction``."""
