"""Per-feature histograms over a subset of the rows in a binned block."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from latecast.session import ship_to_executors

ship_to_executors(__name__)

# Given enough rows, features are bundled and aggregated in one pass, up to this many bin combinations per bundle.
BUNDLE_CELLS = 4096
MIN_ROWS_TO_BUNDLE = 8000


class HistogramBuilder:
    """Builds histograms with `sizes` bins per feature, broken down by `labels` if `num_classes` is nonzero."""

    def __init__(
        self,
        codes: np.ndarray,
        sizes: Sequence[int],
        labels: np.ndarray,
        num_classes: int,
    ):
        self.codes = codes
        self.sizes = sizes
        self.labels = labels if num_classes else None
        self.width = num_classes or 1
        self.bundles, self._keys = [()], {}
        for feature in reversed(range(len(sizes))):
            if math.prod(sizes[i] for i in (feature, *self.bundles[-1])) > BUNDLE_CELLS:
                self.bundles.append(())
            self.bundles[-1] += (feature,)

    def sums(
        self, features: set[int], row_indices: np.ndarray, stats: list
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each feature with every array in `stats` summed by bin, then class. A None entry counts rows."""
        for bundle in self.bundles if len(row_indices) >= MIN_ROWS_TO_BUNDLE else ():
            if len(selected := features.intersection(bundle)) > 1:
                joint_hists, marginal_indices, features = (
                    self._joint(bundle, row_indices, stats),
                    self._key(bundle)[1],
                    features - selected,
                )
                for feature in selected:
                    yield feature, [
                        np.bincount(marginal_indices[feature], hist)
                        for hist in joint_hists
                    ]
        for feature in features:
            yield feature, self._joint((feature,), row_indices, stats)

    def _joint(
        self, bundle: tuple[int, ...], row_indices: np.ndarray, stats: list
    ) -> list[np.ndarray]:
        key, marginal_indices = self._key(bundle)
        key, num_cells = key.take(row_indices).astype(np.intp), len(
            marginal_indices[bundle[0]]
        )
        return [np.bincount(key, weights, num_cells) for weights in stats]

    def _key(self, bundle: tuple[int, ...]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return each row's joint histogram index and, per feature, the mapping from joint to marginal indices."""
        if bundle not in self._keys:
            shape = [*[self.sizes[feature] for feature in bundle], self.width]
            key = np.zeros(self.codes.shape[1], np.min_scalar_type(math.prod(shape)))
            for size, values in zip(
                shape, [*[self.codes[feature] for feature in bundle], self.labels]
            ):
                if values is not None:
                    key *= size
                    key += values.astype(key.dtype, copy=False)
            *feature_codes, label = np.indices(shape).reshape(len(shape), -1)
            self._keys[bundle] = key, {
                feature: code * self.width + label
                for feature, code in zip(bundle, feature_codes)
            }
        return self._keys[bundle]
