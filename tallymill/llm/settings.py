"""Production settings shared by the named queries and the corpus pipeline."""

from tallymill.llm.labels import Holdout

# The same vocabulary in two formats, both located in $TOKENIZER_DIR.
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7
QUALITY_HOLDOUT = Holdout(folds=4, fold=2)
TOXICITY_HOLDOUT = Holdout(folds=3, fold=1)

NUM_SHARDS = 16
