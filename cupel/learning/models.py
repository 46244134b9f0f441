"""Persistence for small fitted models, so that later batches are scored with the same model."""

from dataclasses import asdict
from typing import Self

from cupel.sources.location import Location


class StoredModel:
    """Base class for dataclasses with serializable fields. ``save`` adds a version and ``load`` reads the latest."""

    def save(self, folder: Location) -> None:
        folder.add_document(asdict(self))

    @classmethod
    def load(cls, folder: Location) -> Self:
        document = folder.latest_document()
        if document is None:
            raise FileNotFoundError(f"There is no model in {folder.path}")
        return cls(**document)
