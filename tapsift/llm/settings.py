"""Settings shared by the named corpus queries and the corpus pipeline."""

# Classification threshold: scores at or above this value are predicted positive.
MIN_SCORE = 0.7

# The held-out fold and the total number of folds.
QUALITY_TEST_FOLD = (2, 4)
TOXICITY_TEST_FOLD = (1, 3)

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
N_SHARDS = 64
