"""Match parser column names to the names in the declared schema."""


def spelling(name: str) -> str:
    """Normalize a name by removing underscores and lowercasing it."""
    return name.replace("_", "").lower()


def is_lineage(name: str) -> bool:
    """Return whether this is a lineage column, whose parsed values are replaced at load time."""
    return spelling(name) in ("ds", "matchid")
