"""A made-up face model for the tests: whatever is not white is one face, and its vector counts its grey levels."""

from __future__ import annotations

import os
import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers do not have the tests' folder


class LevelModel:
    """With ``log``, a folder, every worker notes there when it loads the model and how many images each call has."""

    def __init__(self, log: str | None = None):
        self.log = log
        self._note("load")

    def _note(self, text: object) -> None:
        if self.log:
            with open(f"{self.log}/{os.getpid()}", "a") as out:
                print(text, file=out)

    def detect(self, images: list[np.ndarray]) -> list[list[tuple]]:
        self._note(len(images))
        return [self._face(image if image.ndim == 2 else image.min(axis=2)) for image in images]

    @staticmethod
    def _face(grey: np.ndarray) -> list[tuple]:
        y, x = np.nonzero(grey < 250)
        return [(0.9, (x.min(), y.min(), x.max() + 1, y.max() + 1), None)] if len(y) else []

    def embed(self, images: list[np.ndarray]) -> list[np.ndarray]:
        return [np.tile(np.bincount(image.ravel(), minlength=256), 2) for image in images]


class BrokenDetector(LevelModel):
    def detect(self, images: list[np.ndarray]) -> list[list[tuple]]:
        raise RuntimeError("the detector is broken")
