"""Settings of the three fare models (taxi, Uber, Lyft).

One trainer serves all three; only these settings differ.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Tuning grid shared by every model, in search order.
MAX_ITERS = (10, 100, 1000)
REG_PARAMS = (0.1, 0.01, 0.001, 1.0, 10.0)
FOLDS = 5
SEED = 11


@dataclass(frozen=True)
class ModelSettings:
    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    unit: str
    test_fraction: float
    seed: int = SEED
    folds: int = FOLDS
    max_iters: tuple[int, ...] = MAX_ITERS
    reg_params: tuple[float, ...] = REG_PARAMS
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def renamed(self, name: str) -> "ModelSettings":
        """The same settings for a model of another name."""
        return replace(self, name=name)

    def without_categories(self, name: str) -> "ModelSettings":
        """The same model restricted to one product: no categorical feature."""
        return ModelSettings(
            name=name,
            numeric=self.numeric,
            categorical=(),
            label=self.label,
            unit=self.unit,
            test_fraction=self.test_fraction,
            seed=self.seed,
            folds=self.folds,
            max_iters=self.max_iters,
            reg_params=self.reg_params,
        )


TAXI = ModelSettings(
    name="taxi",
    numeric=("trip_distance", "duration", "start_hour", "start_minute", "start_second"),
    categorical=("store_and_fwd_flag", "ratecodeid"),
    label="fare_amount",
    unit="trip_id",
    test_fraction=0.30,
)

UBER = ModelSettings(
    name="uber",
    numeric=("duration", "surge_multiplier", "distance", "hour", "minute", "second"),
    categorical=("name",),
    label="cost",
    unit="request_id",
    test_fraction=0.30,
)

LYFT = ModelSettings(
    name="lyft",
    numeric=("duration", "distance", "primetime", "hour", "minute"),
    categorical=("name",),
    label="cost",
    unit="request_id",
    test_fraction=0.10,
)

# The Lyft model with the second of the collection time as one more feature.
LYFT_WITH_SECOND = ModelSettings(
    name="lyft_second",
    numeric=("duration", "distance", "primetime", "hour", "minute", "second"),
    categorical=("name",),
    label="cost",
    unit="request_id",
    test_fraction=0.10,
)

MODELS = {s.name: s for s in (TAXI, UBER, LYFT)}
