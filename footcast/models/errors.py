"""Exceptions raised during model fitting."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""
