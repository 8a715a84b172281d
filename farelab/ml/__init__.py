"""Fare models: feature encoding, seeded splits, ridge fits, tuning and scoring."""
