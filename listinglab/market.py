"""Business constants for the property market that the jobs serve."""

HOME_REGION = "Quelmara"

# Operation types with a dedicated price model: sales and rentals.
MODELLED_OPERATIONS = ("Venta", "Alquiler")

# Cleaning rules: the fixed exchange rate, the quantile bounds for price outliers, and the
# minimum plausible surface area in square metres.
PEN_PER_USD = 3.5
LOWER_PRICE_QUANTILE = 0.01
UPPER_PRICE_QUANTILE = 0.99
MIN_SURFACE = 10.0

# Pseudo-observations that shrink a district's mean price towards its operation type's mean.
SMOOTHING_ROWS = 10

# Evaluation: the global random seed, the test fraction, the number of cross-validation folds, and
# the holdout month for out-of-time validation.
SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
HELD_OUT_MONTH = "2020-02"

# Inclusive event-time range used to populate the online table.
ONLINE_START = "2019-01-01"
ONLINE_END = "2020-04-01"

# Inclusive drift thresholds: the distance per feature and the share of drifted features per dataset.
DRIFT_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5

# Listing features, and the subset that the price models treat as categorical.
SERVED_FEATURES = ("district", "surface", "property_type", "operation_type")
CATEGORICAL_FEATURES = ("district", "property_type")

# The only derived feature, which is also persisted in the feature stores.
DISTRICT_PRICE = "district_avg_price_per_m2"
STORED_FEATURES = (*SERVED_FEATURES, DISTRICT_PRICE)
