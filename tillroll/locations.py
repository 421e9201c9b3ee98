"""Input and output paths for a refresh."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Locations:
    """Input and output folders on any file system accessible to Spark.

    ``raw`` contains ``receipts.json``, ``brands.json`` and ``users.json``, each a JSON Lines file
    or a folder of such files. All other folders are outputs.
    """

    raw: str
    csv: str
    json: str
    rejects: str
    staging: str
    warehouse: str

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> Locations:
        """Default each location to a subfolder of ``root`` unless it is set in ``overrides``."""
        defaults = {
            field.name: f"{root.rstrip('/')}/{field.name}" for field in fields(cls)
        }
        return cls(
            **defaults | {name: path for name, path in overrides.items() if path}
        )
