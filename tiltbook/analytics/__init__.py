"""Reports on published order books and imbalance history."""
