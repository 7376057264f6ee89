"""Argument validation that runs before any Spark job starts."""


def require_at_least(minimum: float, **arguments: float) -> None:
    """Raise ``ValueError`` for the first argument that is ``None``, NaN or below ``minimum``."""
    for name, value in arguments.items():
        if value is None or not value >= minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_positive(**arguments: float) -> None:
    """Raise ``ValueError`` for the first argument that is not a positive number."""
    for name, value in arguments.items():
        if value is None or not value > 0:
            raise ValueError(f"{name} must be above 0, got {value}")


def require_not_none(**arguments: object) -> None:
    """Raise ``ValueError`` for the first argument that is ``None``."""
    for name, value in arguments.items():
        if value is None:
            raise ValueError(f"{name} is required")


def validate_clustering_params(k: int, z: int, n_buckets: int = 1) -> None:
    """Raise ``ValueError`` unless ``k`` and ``n_buckets`` are at least 1 and ``z`` is non-negative."""
    require_at_least(1, k=k, n_buckets=n_buckets)
    require_at_least(0, z=z)
