"""Price models on Spark ML: features, trainers, cross-validation, tuning and scoring."""
