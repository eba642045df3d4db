"""Business rules and their defaults."""

from dataclasses import dataclass

# Valid star rating range (inclusive) and upper bound for a valid price (exclusive).
MIN_RATING = 1.0
MAX_RATING = 5.0
MAX_PRICE = 10000.0

# Dimension of the hashed text vectors.
NUM_BUCKETS = 1000

# Fraction, maximum size and random seed for the review sample.
SAMPLE_FRACTION = 0.1
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

# Reviews after this cutoff (epoch milliseconds) get RECENT_WEIGHT; the rest get OLD_WEIGHT.
RECENCY_CUTOFF = 1600000000000
RECENT_WEIGHT = 1.0
OLD_WEIGHT = 0.5

# Multiplier that converts a product's sum of ratings into its popularity score.
POPULARITY_SCALE = 0.01

# Default values for missing catalog attributes.
UNKNOWN_CATEGORY = "Unknown"
UNKNOWN_TITLE = "Unknown Product"
UNKNOWN_STORE = "Unknown Store"

# Models train on reviews before 2023-01-01 UTC (epoch milliseconds) and are evaluated on the rest.
HOLDOUT_START = 1672531200000

# Minimum rating that counts as positive feedback.
LIKED_RATING = 4.0

# Fallback rating for models when there is no training data.
NEUTRAL_RATING = (MIN_RATING + MAX_RATING) / 2


@dataclass(frozen=True)
class Settings:
    """Business rule configuration for a single job run."""

    min_rating: float = MIN_RATING
    max_rating: float = MAX_RATING
    max_price: float = MAX_PRICE
    num_buckets: int = NUM_BUCKETS
    sample_fraction: float = SAMPLE_FRACTION
    sample_size: int = SAMPLE_SIZE
    sample_seed: int = SAMPLE_SEED
    recency_cutoff: int = RECENCY_CUTOFF
    recent_weight: float = RECENT_WEIGHT
    old_weight: float = OLD_WEIGHT
    popularity_scale: float = POPULARITY_SCALE
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.min_rating > self.max_rating:
            raise ValueError("min_rating must not exceed max_rating")
        if self.max_price <= 0:
            raise ValueError("max_price must be positive")
        if self.num_buckets < 1:
            raise ValueError("num_buckets must be positive")
        if not 0 <= self.sample_fraction <= 1:
            raise ValueError("sample_fraction must be from 0 to 1")
        if self.sample_size < 0:
            raise ValueError("sample_size must not be negative")


DEFAULTS = Settings()
