"""boostwise: boosted decision stumps, trees and model comparison on Spark tables.

Every row-level step (cleaning, encoding, splitting, split search, scoring and
evaluation) runs as a Spark DataFrame job. Only fitted splits, learner
weights and scalar metrics reach the Spark driver.
"""

__version__ = "0.1.0"
