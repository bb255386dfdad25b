"""Models for imputation and duplicate scoring, each evaluated on held-out rows."""
