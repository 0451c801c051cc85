"""Dates, thresholds and model parameters used by the jobs."""

from dataclasses import dataclass
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest, which averages deep trees fitted to bootstrap samples."""

    trees: int = 300
    max_depth: int = 15
    min_split_rows: int = 5
    min_leaf_rows: int = 2
    feature_fraction: float = 1.0
    bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared loss, which fits successive shallow trees to the residuals."""

    trees: int = 500
    learning_rate: float = 0.03
    max_depth: int = 6
    min_split_rows: int = 6
    min_leaf_rows: int = 3
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs never read the system clock: the current date is always derived from ``run_time``."""

    run_time: datetime = datetime(2026, 9, 28, 3, 17, tzinfo=timezone.utc)

    # Collection: the expected date range, the weather archive lag, and when the panel was last built.
    history_start: date = date(2020, 1, 1)
    history_end: date = date(2026, 9, 24)
    archive_delay_days: int = 5
    panel_built_at: datetime = datetime(2026, 9, 1, tzinfo=timezone.utc)

    # Daily tables are partitioned by period and into this many grid buckets; 0 derives the count from the input
    # size. The count is fixed when the first such table is written to an output directory.
    grid_buckets: int = 0

    # Demand below these thresholds is a placeholder that the source shows until actual figures are available.
    zone_floor_mw: float = 50.0
    total_floor_mw: float = 450.0

    # Weekend days (Monday = 0): Friday and Saturday.
    weekend: tuple[int, ...] = (4, 5)

    # Last observation dates of the training and validation periods. Later rows are the holdout.
    train_end: date = date(2024, 12, 31)
    validation_end: date = date(2025, 12, 31)
    fold_years: tuple[int, ...] = (2023, 2024, 2025)

    # Ridge penalties: the deployed value, the untuned baseline, and the grid search candidates.
    alpha: float = 0.01
    untuned_alpha: float = 1.0
    alpha_grid: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0)
    forest: ForestSettings = ForestSettings()
    boosted: BoostingSettings = BoostingSettings()

    horizon_days: int = 8
    total_backtest_days: int = 14
    backtest_start: date = date(2025, 1, 1)
    backtest_step_days: int = 7

    # Report limits: history rows served, entries per ranking, and trailing days in a drill-down.
    history_rows: int = 90
    ranked_days: int = 10
    final_days: int = 7

    @property
    def tree_models(self) -> dict[str, ForestSettings | BoostingSettings]:
        """Settings for both tree models, keyed by ``model_kind``."""
        return {"forest": self.forest, "boosted": self.boosted}

    def __post_init__(self) -> None:
        for name in ("run_time", "panel_built_at"):
            if getattr(self, name).tzinfo is None:
                raise ValueError(f"{name} needs a time zone")
        for name in (
            "horizon_days",
            "total_backtest_days",
            "backtest_step_days",
            "ranked_days",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 1 <= self.history_rows <= 365:
            raise ValueError("history_rows must be between 1 and 365")
        if min(self.alpha, self.untuned_alpha, *self.alpha_grid) <= 0:
            raise ValueError("ridge penalties must be positive")
        if self.train_end > self.validation_end:
            raise ValueError("train_end must not be after validation_end")


DEFAULTS = Settings()
