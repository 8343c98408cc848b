"""Segmentation models that can be handed to the water flow.

A model factory is called once per task and returns a function from a (height, width, 3)
array of red, green and nir reflectance (NaN where missing) to a boolean water mask.
"""

from __future__ import annotations

import numpy as np

from hydrolens.operators.pixel_classifier import PixelClassifier


def linear_water_model(coef: tuple[float, float, float] = (0.0, 1.0, -1.0), bias: float = 0.0):
    """A linear pixel classifier ``coef . (red, green, nir) + bias > 0``; missing bands mean
    not water. The default coefficients reproduce the NDWI > 0 rule for positive reflectance."""
    weights = np.asarray(coef, dtype=float)

    def load():
        def predict(stack: np.ndarray) -> np.ndarray:
            score = stack @ weights + bias
            return np.nan_to_num(score, nan=-1.0) > 0

        return predict

    return load


def classifier_model(classifier: PixelClassifier):
    """A trained classifier of red, green and near infrared as a model factory."""

    def load():
        return classifier.predict_array

    return load
