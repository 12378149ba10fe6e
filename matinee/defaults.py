"""Default product thresholds. Operators accept these values as arguments."""

# Valid range of star ratings, inclusive.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Minimum rating for a movie to count as liked by a user, and as relevant during evaluation.
LIKE_THRESHOLD = 4.0

# Users and movies with fewer ratings than this are considered rare.
RARE_THRESHOLD = 5

# Minimum number of votes for a movie to appear in the top-rated ranking.
MIN_VOTES = 50

# A model may be released only if its RMSE is strictly below this limit.
RMSE_LIMIT = 1.2

# Top-k list sizes: one for publishing, and one for display and evaluation.
PUBLISHED_TOP_K = 50
DEFAULT_TOP_K = 10

SEED = 42
