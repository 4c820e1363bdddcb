"""Models trained with Spark on order books and imbalance history."""
