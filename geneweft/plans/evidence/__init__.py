"""Evidence: auditing provider deliveries and aggregating by target, disease and drug."""
