"""Standard scaling and PCA, fitted in a single pass and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from forecourt.functions.columns import quoted
from forecourt.operators.moments import compute_moments


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(x - mean) / std``; a ``std`` of 0 gives 0."""

    columns: list[str]
    mean: list[float]
    std: list[float]

    def apply(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add a scaled copy of each column, named with ``prefix``, imputing nulls with the mean."""
        scaled_cols = {
            prefix
            + name: zeroifnull((col(quoted(name)) - mean) * (1 / std if std else 0.0))
            for name, mean, std in zip(self.columns, self.mean, self.std, strict=True)
        }
        return df.withColumns(scaled_cols)


@dataclass(frozen=True)
class PrincipalComponents:
    """All principal components by descending variance, each with its largest loading positive."""

    scaler: Scaler
    rows: int
    variances: list[float]
    loadings: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        standardise: bool = True,
        weight: str | None = None,
    ) -> PrincipalComponents:
        """Fit PCA on centred columns, optionally scaled to unit variance (0 if constant)."""
        moments = compute_moments(df, columns, weight)
        matrix = (
            np.nan_to_num(moments.correlation) if standardise else moments.covariance
        )
        std = moments.std if standardise else np.ones(len(columns))
        variances, eigenvectors = np.linalg.eigh(matrix)
        loadings = [
            component * np.sign(component[np.abs(component).argmax()])
            for component in eigenvectors.T[::-1]
        ]
        return cls(
            Scaler(list(columns), moments.mean.tolist(), std.tolist()),
            round(moments.weight),
            np.maximum(variances[::-1], 0).tolist(),
            [component.tolist() for component in loadings],
        )

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> PrincipalComponents:
        """Rebuild an instance from the output of ``dataclasses.asdict``."""
        return cls(**{**data, "scaler": Scaler(**data["scaler"])})

    def apply(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add each row's scores on the leading components, one per name in ``output_cols``."""
        scaled_cols = [f"scaled_{name}" for name in self.scaler.columns]

        def project(component: Sequence[float]) -> Column:
            terms = (
                f"{quoted(name)} * {loading!r}D"
                for name, loading in zip(scaled_cols, component)
            )
            return expr(" + ".join(terms))

        scores = {
            name: project(component)
            for name, component in zip(output_cols, self.loadings)
        }
        return self.scaler.apply(df, "scaled_").withColumns(scores).drop(*scaled_cols)

    def scree(self, target_ratio: float) -> list[tuple[int, float, float, bool]]:
        """Return scree plot data, one tuple per component.

        Each holds the component number, its explained variance ratio, the cumulative ratio and
        whether it is the first to reach ``target_ratio``.
        """
        cumulative = np.cumsum(self.variances)
        if not cumulative[-1]:
            return []
        ratios, cumulative = (
            np.divide(self.variances, cumulative[-1]),
            cumulative / cumulative[-1],
        )
        cutoff_idx = int(np.argmax(cumulative >= target_ratio))
        return [
            (i + 1, float(ratios[i]), float(cumulative[i]), i == cutoff_idx)
            for i in range(len(ratios))
        ]
