"""Training, tuning, persistence and scoring for the delay models."""
