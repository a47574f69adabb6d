"""Machine learning models that supplement the rule-based logic."""
